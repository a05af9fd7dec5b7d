-- Sale segments from the two flags: size, exact median, mean and rates.
-- uses: model_dataset
SELECT CAST(2 * is_new_build + is_freehold AS INTEGER) AS segment_id, count(*) AS n,
       quantile_cont(price, 0.5) AS median_price, avg(price) AS mean_price,
       avg(is_new_build) AS new_build_rate, avg(is_freehold) AS freehold_rate
FROM model_dataset
GROUP BY 1

SELECT 'price' AS column_name, CAST(count(price) AS BIGINT) AS count, avg(price) AS mean,
       stddev_samp(price) AS std, CAST(min(price) AS DOUBLE) AS min,
       quantile_cont(price, 0.25) AS p25, quantile_cont(price, 0.5) AS p50, quantile_cont(price, 0.75) AS p75,
       CAST(max(price) AS DOUBLE) AS max
FROM price_paid

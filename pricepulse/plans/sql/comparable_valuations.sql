-- Every valid sale with the median of same-type sales in its district 1 to 365 days earlier.
WITH places AS (
  SELECT DISTINCT date_of_transfer AS day, property_type AS t, district AS d, county AS c FROM valid_sales
),
found AS (
  SELECT day, t, d, c, count(*) AS n, quantile_cont(v.price, 0.5) AS median
  FROM places JOIN valid_sales v
    ON v.property_type = t AND v.district = d AND v.county IS NOT DISTINCT FROM c
   AND day - v.date_of_transfer BETWEEN 1 AND 365
  GROUP BY ALL
)
SELECT transaction_id, date_of_transfer, property_type, district, county, price,
       coalesce(n, 0) AS n_comparables, median AS comparable_price, price / median AS price_ratio
FROM valid_sales LEFT JOIN found
  ON date_of_transfer = day AND property_type = t AND district = d AND county IS NOT DISTINCT FROM c

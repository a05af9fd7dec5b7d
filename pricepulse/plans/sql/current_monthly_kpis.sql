-- uses: apply_monthly_updates
WITH s AS (
  SELECT price, date_of_transfer, upper(trim(property_type, {ws})) AS property_type,
         upper(trim(district, {ws})) AS district
  FROM apply_monthly_updates),
v AS (
  SELECT * FROM s WHERE price > 0 AND date_of_transfer IS NOT NULL AND district IS NOT NULL AND district <> ''
    AND property_type IN ('F', 'S', 'D', 'T', 'O'))
SELECT CAST(date_trunc('month', date_of_transfer) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS sales_volume, CAST(sum(price) AS BIGINT) AS total_revenue,
       avg(price) AS avg_price, quantile_cont(price, 0.5) AS median_price
FROM v GROUP BY 1 ORDER BY 1

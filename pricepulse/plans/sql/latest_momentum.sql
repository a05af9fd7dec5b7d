-- uses: monthly_kpis
WITH l AS (
  SELECT month, median_price, sales_volume,
         lag(median_price) OVER (ORDER BY month) AS prev_med,
         lag(sales_volume) OVER (ORDER BY month) AS prev_vol
  FROM monthly_kpis)
SELECT month AS latest_month, median_price AS latest_median_price,
       median_price / nullif(prev_med, 0) - 1 AS median_change,
       CAST(sales_volume AS DOUBLE) / nullif(prev_vol, 0) - 1 AS volume_change
FROM l ORDER BY month DESC LIMIT 1

-- uses: monthly_kpis_yoy
SELECT * FROM (
  SELECT month, sales_volume, median_price, yoy_sales_volume, yoy_median_price
  FROM monthly_kpis_yoy ORDER BY month DESC LIMIT 12) ORDER BY month

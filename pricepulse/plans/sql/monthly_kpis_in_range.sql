-- uses: monthly_kpis_yoy
SELECT month, sales_volume, total_revenue, median_price, yoy_sales_volume, yoy_total_revenue, yoy_median_price
FROM monthly_kpis_yoy ORDER BY month

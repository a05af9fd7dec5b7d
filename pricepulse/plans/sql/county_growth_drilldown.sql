-- uses: county_growth_yoy, sales_concentration_county
SELECT month, county, sales_volume, median_price, yoy_sales_volume, yoy_median_price FROM county_growth_yoy
WHERE county IS NOT DISTINCT FROM (SELECT county FROM sales_concentration_county WHERE rnk = 1)
ORDER BY month

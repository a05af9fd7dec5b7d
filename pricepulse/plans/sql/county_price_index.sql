-- uses: monthly_by_county
SELECT month, county, median_price,
       median_price * 100 / first_value(median_price) OVER (PARTITION BY county ORDER BY month) AS median_price_index
FROM monthly_by_county ORDER BY month, county NULLS LAST

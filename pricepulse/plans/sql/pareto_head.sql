-- uses: sales_concentration_county
SELECT rnk, county, sales, cum_share FROM sales_concentration_county WHERE rnk <= 30 ORDER BY rnk

-- uses: district_kpis, sales_concentration_county
SELECT * FROM district_kpis
WHERE county IS NOT DISTINCT FROM (SELECT county FROM sales_concentration_county WHERE rnk = 1)
ORDER BY sales_volume DESC, district LIMIT 20

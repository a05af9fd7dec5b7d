-- uses: county_kpis
SELECT * FROM county_kpis ORDER BY sales_volume DESC, county ASC NULLS LAST LIMIT 10

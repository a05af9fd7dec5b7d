-- uses: county_dispersion
SELECT county, n_sales, median_price, iqr FROM county_dispersion
ORDER BY n_sales DESC, county ASC NULLS LAST LIMIT 10

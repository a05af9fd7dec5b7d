-- uses: county_dispersion
SELECT county, n_sales, median_price, p90 FROM county_dispersion WHERE n_sales >= 100
ORDER BY median_price DESC, county ASC NULLS LAST LIMIT 10

-- District features, with districts cut into median-price terciles numbered from 0.
-- uses: district_features
SELECT *, CAST(ntile(3) OVER (ORDER BY median_price, county NULLS FIRST, district) - 1 AS INTEGER) AS district_segment
FROM district_features

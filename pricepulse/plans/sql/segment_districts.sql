-- All tercile-segmented districts, busiest first, at most 300.
-- uses: district_features, district_rule_segments
SELECT county, district, district_segment, n_sales, median_price, new_build_rate, freehold_rate,
       iqr_price, share_flat, share_detached
FROM district_rule_segments
ORDER BY n_sales DESC, county, district
LIMIT 300

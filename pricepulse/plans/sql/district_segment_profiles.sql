-- Unweighted means of the district features per tercile segment.
-- uses: district_features, district_rule_segments
SELECT district_segment, count(*) AS n_districts,
       avg(median_price) AS avg_median_price, avg(new_build_rate) AS avg_new_build_rate,
       avg(freehold_rate) AS avg_freehold_rate, avg(iqr_price) AS avg_iqr_price,
       avg(share_flat) AS avg_share_flat, avg(share_detached) AS avg_share_detached
FROM district_rule_segments
GROUP BY district_segment

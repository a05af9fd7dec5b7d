-- Largest tercile segment and the one with the highest mean new-build rate.
-- uses: district_features, district_rule_segments, district_segment_profiles
SELECT
  (SELECT district_segment FROM district_segment_profiles ORDER BY n_districts DESC, district_segment LIMIT 1) AS largest_segment,
  (SELECT n_districts FROM district_segment_profiles ORDER BY n_districts DESC, district_segment LIMIT 1) AS largest_n_districts,
  (SELECT district_segment FROM district_segment_profiles ORDER BY avg_new_build_rate DESC, district_segment LIMIT 1) AS newest_segment,
  (SELECT avg_new_build_rate FROM district_segment_profiles ORDER BY avg_new_build_rate DESC, district_segment LIMIT 1) AS newest_new_build_rate

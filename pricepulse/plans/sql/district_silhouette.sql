-- Exact mean silhouette of the tercile segments, Euclidean distance on z-scores.
-- uses: district_features, district_features_scaled, district_rule_segments
WITH p AS (
  SELECT row_number() OVER () AS pid, s.*, r.district_segment AS seg
  FROM district_features_scaled s
  JOIN district_rule_segments r
    ON s.county IS NOT DISTINCT FROM r.county AND s.district IS NOT DISTINCT FROM r.district
),
d AS (
  SELECT a.pid, a.seg, b.seg AS other, sqrt((a.z_n_sales - b.z_n_sales) * (a.z_n_sales - b.z_n_sales) + (a.z_median_price - b.z_median_price) * (a.z_median_price - b.z_median_price) + (a.z_avg_price - b.z_avg_price) * (a.z_avg_price - b.z_avg_price) + (a.z_iqr_price - b.z_iqr_price) * (a.z_iqr_price - b.z_iqr_price) + (a.z_new_build_rate - b.z_new_build_rate) * (a.z_new_build_rate - b.z_new_build_rate) + (a.z_freehold_rate - b.z_freehold_rate) * (a.z_freehold_rate - b.z_freehold_rate) + (a.z_share_flat - b.z_share_flat) * (a.z_share_flat - b.z_share_flat) + (a.z_share_semi - b.z_share_semi) * (a.z_share_semi - b.z_share_semi) + (a.z_share_detached - b.z_share_detached) * (a.z_share_detached - b.z_share_detached) + (a.z_share_terraced - b.z_share_terraced) * (a.z_share_terraced - b.z_share_terraced) + (a.z_share_other - b.z_share_other) * (a.z_share_other - b.z_share_other)) AS dist
  FROM p a JOIN p b ON a.pid <> b.pid
),
m AS (
  SELECT pid, seg, other, avg(dist) AS mean_dist FROM d GROUP BY pid, seg, other
),
s AS (
  SELECT p.pid,
         max(CASE WHEN m.other = p.seg THEN m.mean_dist END) AS a,
         min(CASE WHEN m.other <> p.seg THEN m.mean_dist END) AS b
  FROM p LEFT JOIN m ON m.pid = p.pid
  GROUP BY p.pid
)
SELECT count(*) AS n_points,
       avg(CASE WHEN a IS NULL OR b IS NULL THEN 0.0
                WHEN greatest(a, b) = 0 THEN 0.0
                ELSE (b - a) / greatest(a, b) END) AS silhouette
FROM s

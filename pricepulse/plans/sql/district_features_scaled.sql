-- Each numeric district feature as a z-score over all districts.
-- uses: district_features
SELECT county, district,
       CASE WHEN coalesce(stddev_pop(n_sales) OVER (), 0) = 0 THEN 0.0 ELSE (n_sales - avg(n_sales) OVER ()) / stddev_pop(n_sales) OVER () END AS z_n_sales,
       CASE WHEN coalesce(stddev_pop(median_price) OVER (), 0) = 0 THEN 0.0 ELSE (median_price - avg(median_price) OVER ()) / stddev_pop(median_price) OVER () END AS z_median_price,
       CASE WHEN coalesce(stddev_pop(avg_price) OVER (), 0) = 0 THEN 0.0 ELSE (avg_price - avg(avg_price) OVER ()) / stddev_pop(avg_price) OVER () END AS z_avg_price,
       CASE WHEN coalesce(stddev_pop(iqr_price) OVER (), 0) = 0 THEN 0.0 ELSE (iqr_price - avg(iqr_price) OVER ()) / stddev_pop(iqr_price) OVER () END AS z_iqr_price,
       CASE WHEN coalesce(stddev_pop(new_build_rate) OVER (), 0) = 0 THEN 0.0 ELSE (new_build_rate - avg(new_build_rate) OVER ()) / stddev_pop(new_build_rate) OVER () END AS z_new_build_rate,
       CASE WHEN coalesce(stddev_pop(freehold_rate) OVER (), 0) = 0 THEN 0.0 ELSE (freehold_rate - avg(freehold_rate) OVER ()) / stddev_pop(freehold_rate) OVER () END AS z_freehold_rate,
       CASE WHEN coalesce(stddev_pop(share_flat) OVER (), 0) = 0 THEN 0.0 ELSE (share_flat - avg(share_flat) OVER ()) / stddev_pop(share_flat) OVER () END AS z_share_flat,
       CASE WHEN coalesce(stddev_pop(share_semi) OVER (), 0) = 0 THEN 0.0 ELSE (share_semi - avg(share_semi) OVER ()) / stddev_pop(share_semi) OVER () END AS z_share_semi,
       CASE WHEN coalesce(stddev_pop(share_detached) OVER (), 0) = 0 THEN 0.0 ELSE (share_detached - avg(share_detached) OVER ()) / stddev_pop(share_detached) OVER () END AS z_share_detached,
       CASE WHEN coalesce(stddev_pop(share_terraced) OVER (), 0) = 0 THEN 0.0 ELSE (share_terraced - avg(share_terraced) OVER ()) / stddev_pop(share_terraced) OVER () END AS z_share_terraced,
       CASE WHEN coalesce(stddev_pop(share_other) OVER (), 0) = 0 THEN 0.0 ELSE (share_other - avg(share_other) OVER ()) / stddev_pop(share_other) OVER () END AS z_share_other
FROM district_features

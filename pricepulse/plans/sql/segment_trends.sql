-- Yearly figures of the district segments, with their share of all sales and growth on the year before.
-- uses: district_features, district_rule_segments
WITH market AS (SELECT year, count(*) AS n FROM valid_sales GROUP BY year),
yearly AS (
  SELECT s.district_segment, v.year, count(*) AS sales_volume, CAST(sum(v.price) AS BIGINT) AS total_revenue,
         quantile_cont(v.price, 0.5) AS median_price
  FROM valid_sales v
  JOIN district_rule_segments s ON v.district = s.district AND v.county IS NOT DISTINCT FROM s.county
  GROUP BY ALL
)
SELECT y.*, y.sales_volume / m.n AS market_share,
       (y.sales_volume - p.sales_volume) / p.sales_volume AS yoy_sales_volume,
       (y.median_price - p.median_price) / p.median_price AS yoy_median_price
FROM yearly y JOIN market m USING (year)
LEFT JOIN yearly p ON p.district_segment = y.district_segment AND p.year = y.year - 1

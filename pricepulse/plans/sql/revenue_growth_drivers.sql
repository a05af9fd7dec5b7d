-- Each county's change in revenue on the year before, split into volume, mix and price effects.
WITH kinds AS (
  SELECT county, year, district, property_type, is_new_build, is_freehold, count(*) AS n, avg(price) AS mean_price
  FROM valid_sales GROUP BY ALL
),
years AS (SELECT county, year, count(*) AS n, CAST(sum(price) AS BIGINT) AS revenue FROM valid_sales GROUP BY ALL),
prices AS (
  SELECT k.county, k.year, sum(k.n * (k.mean_price - p.mean_price)) AS effect
  FROM kinds k JOIN kinds p
    ON p.year = k.year - 1 AND p.county IS NOT DISTINCT FROM k.county AND p.district = k.district
   AND p.property_type = k.property_type AND p.is_new_build = k.is_new_build AND p.is_freehold = k.is_freehold
  GROUP BY ALL
),
effects AS (
  SELECT y.county, y.year, b.revenue AS previous_revenue, y.revenue AS total_revenue,
         (y.n - b.n) * (b.revenue / b.n) AS volume, coalesce(p.effect, 0) AS price
  FROM years y JOIN years b ON b.year = y.year - 1 AND b.county IS NOT DISTINCT FROM y.county
  LEFT JOIN prices p ON p.year = y.year AND p.county IS NOT DISTINCT FROM y.county
)
SELECT county, year, previous_revenue, total_revenue, round(volume, 2) AS volume_effect,
       round(total_revenue - previous_revenue - volume - price, 2) AS mix_effect, round(price, 2) AS price_effect
FROM effects

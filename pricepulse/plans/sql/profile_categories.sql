WITH u AS (
  SELECT 'property_type' AS column_name, property_type AS value FROM price_paid
  UNION ALL SELECT 'old_new', old_new FROM price_paid
  UNION ALL SELECT 'duration', duration FROM price_paid
  UNION ALL SELECT 'town_city', town_city FROM price_paid
  UNION ALL SELECT 'ppd_category_type', ppd_category_type FROM price_paid),
c AS (SELECT column_name, value, CAST(count(*) AS BIGINT) AS n FROM u WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value, n, CAST(count(*) OVER (PARTITION BY column_name) AS BIGINT) AS n_distinct FROM c

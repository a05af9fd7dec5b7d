-- National (county NULL) and named-county monthly series of volume and median price,
-- their last months marked as holdout.
-- uses: monthly_kpis, monthly_by_county
WITH s AS (
  SELECT 'sales_volume' AS series, CAST(NULL AS VARCHAR) AS county, month, CAST(sales_volume AS DOUBLE) AS value
  FROM monthly_kpis
  UNION ALL
  SELECT 'median_price', CAST(NULL AS VARCHAR), month, CAST(median_price AS DOUBLE) FROM monthly_kpis
  UNION ALL
  SELECT 'sales_volume', county, month, CAST(sales_volume AS DOUBLE)
  FROM monthly_by_county WHERE county IS NOT NULL
  UNION ALL
  SELECT 'median_price', county, month, CAST(median_price AS DOUBLE)
  FROM monthly_by_county WHERE county IS NOT NULL
),
r AS (
  SELECT *, count(*) OVER (PARTITION BY series, county) AS n,
         row_number() OVER (PARTITION BY series, county ORDER BY month DESC) AS rn
  FROM s WHERE value IS NOT NULL
)
SELECT series, county, month, value,
       rn <= CASE WHEN n <= 36 THEN greatest(6, least(12, floor(n / 4))) ELSE 12 END AS is_holdout
FROM r

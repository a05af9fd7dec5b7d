-- Levels of the categorical features in the training rows, numbered in code-point order, NULL first.
-- uses: model_dataset
WITH t AS (
  SELECT * FROM model_dataset
  WHERE NOT (CAST('0x' || substr(md5('42:' || transaction_id), 1, 8) AS UBIGINT) / 4294967296.0 < 0.2)
),
l AS (
  SELECT 'property_type' AS feature, property_type AS level FROM t
  UNION SELECT 'duration', duration FROM t
  UNION SELECT 'district', district FROM t
  UNION SELECT 'county', county FROM t
)
SELECT feature, level,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY level ASC NULLS FIRST) - 1 AS INTEGER) AS code
FROM l

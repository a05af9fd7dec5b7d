WITH c AS (
  SELECT count(*) AS n_rows,
         count(*) FILTER (WHERE transaction_id IS NULL) AS transaction_id,
         count(*) FILTER (WHERE price IS NULL) AS price,
         count(*) FILTER (WHERE date_of_transfer IS NULL) AS date_of_transfer,
         count(*) FILTER (WHERE property_type IS NULL) AS property_type,
         count(*) FILTER (WHERE old_new IS NULL) AS old_new,
         count(*) FILTER (WHERE duration IS NULL) AS duration,
         count(*) FILTER (WHERE town_city IS NULL) AS town_city,
         count(*) FILTER (WHERE district IS NULL) AS district,
         count(*) FILTER (WHERE county IS NULL) AS county,
         count(*) FILTER (WHERE ppd_category_type IS NULL) AS ppd_category_type,
         count(*) FILTER (WHERE record_status IS NULL) AS record_status
  FROM price_paid),
u AS (UNPIVOT c ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_null)
SELECT column_name,
       CASE column_name WHEN 'price' THEN 'bigint' WHEN 'date_of_transfer' THEN 'date' ELSE 'string' END AS data_type,
       CAST(n_rows AS BIGINT) AS n_rows, CAST(n_null AS BIGINT) AS n_null
FROM u ORDER BY n_null DESC, column_name

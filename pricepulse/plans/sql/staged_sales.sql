-- Raw sales trimmed (no-break space included), upper-cased, with calendar parts and flags.
SELECT
  trim(transaction_id, {ws}) AS transaction_id,
  price,
  date_of_transfer,
  upper(trim(property_type, {ws})) AS property_type,
  upper(trim(old_new, {ws})) AS old_new,
  upper(trim(duration, {ws})) AS duration,
  upper(trim(town_city, {ws})) AS town_city,
  upper(trim(district, {ws})) AS district,
  upper(trim(county, {ws})) AS county,
  upper(trim(ppd_category_type, {ws})) AS ppd_category_type,
  upper(trim(record_status, {ws})) AS record_status,
  CAST(year(date_of_transfer) AS BIGINT) AS year,
  CAST(month(date_of_transfer) AS BIGINT) AS month,
  CAST(quarter(date_of_transfer) AS BIGINT) AS quarter,
  CAST(CASE WHEN upper(trim(old_new, {ws})) = 'Y' THEN 1 ELSE 0 END AS INTEGER) AS is_new_build,
  CAST(CASE WHEN upper(trim(duration, {ws})) = 'F' THEN 1 ELSE 0 END AS INTEGER) AS is_freehold
FROM price_paid

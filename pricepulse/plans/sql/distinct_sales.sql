-- Distinct registrations with their number of copies and of versions under the same id.
WITH sales AS (
  SELECT transaction_id, price, date_of_transfer, property_type, old_new, duration, town_city, district, county,
         ppd_category_type, record_status, count(*) AS n_copies
  FROM staged_sales GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY transaction_id) AS n_versions FROM sales

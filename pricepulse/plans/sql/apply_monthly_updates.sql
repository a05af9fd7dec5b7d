WITH d AS (
  SELECT transaction_id, price, date_of_transfer, property_type, old_new, duration, town_city, district, county,
         ppd_category_type, record_status, file_month, min(received_at) AS received_at
  FROM price_paid_updates GROUP BY ALL),
r AS (
  SELECT *, trim(transaction_id, {ws}) AS uid,
         row_number() OVER (PARTITION BY trim(transaction_id, {ws})
           ORDER BY file_month DESC NULLS LAST, received_at DESC NULLS LAST, record_status = 'D' DESC, transaction_id DESC NULLS LAST,
                    price DESC NULLS LAST, date_of_transfer DESC NULLS LAST, property_type DESC NULLS LAST,
                    old_new DESC NULLS LAST, duration DESC NULLS LAST, town_city DESC NULLS LAST,
                    district DESC NULLS LAST, county DESC NULLS LAST, ppd_category_type DESC NULLS LAST,
                    record_status DESC NULLS LAST) AS rn
  FROM d),
last AS (SELECT * FROM r WHERE rn = 1)
SELECT transaction_id, price, date_of_transfer, property_type, old_new, duration, town_city, district, county,
       ppd_category_type, record_status
FROM price_paid p WHERE trim(p.transaction_id, {ws}) NOT IN (SELECT uid FROM last WHERE uid IS NOT NULL)
UNION ALL
SELECT transaction_id, price, date_of_transfer, property_type, old_new, duration, town_city, district, county,
       ppd_category_type, record_status
FROM last WHERE record_status IN ('A', 'C')

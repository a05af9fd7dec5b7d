SELECT * FROM price_paid_updates u
WHERE record_status IN ('C', 'D')
  AND trim(transaction_id, {ws}) NOT IN (SELECT trim(transaction_id, {ws}) FROM price_paid WHERE transaction_id IS NOT NULL)

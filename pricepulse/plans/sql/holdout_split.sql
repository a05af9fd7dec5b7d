-- Modelling rows with the repeatable test flag: MD5 of '42:' || id, first 8 hex digits over 2^32, below 0.2.
-- uses: model_dataset
SELECT transaction_id, log_price, property_type, district, county,
       CAST('0x' || substr(md5('42:' || transaction_id), 1, 8) AS UBIGINT) / 4294967296.0 < 0.2 AS is_test
FROM model_dataset

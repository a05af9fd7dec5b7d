SELECT property_type, CAST(count(*) AS BIGINT) AS n FROM price_paid GROUP BY 1
ORDER BY n DESC, property_type ASC NULLS LAST LIMIT 10

WITH l AS (SELECT transaction_id, property_type, year, price, log10(price) AS lp FROM valid_sales),
q AS (SELECT property_type, year, quantile_cont(lp, 0.25) AS q1, quantile_cont(lp, 0.75) AS q3 FROM l GROUP BY 1, 2)
SELECT l.transaction_id, l.property_type, l.year, l.price,
       (l.lp < q.q1 - 1.5 * (q.q3 - q.q1)) OR (l.lp > q.q3 + 1.5 * (q.q3 - q.q1)) AS is_outlier
FROM l JOIN q USING (property_type, year)

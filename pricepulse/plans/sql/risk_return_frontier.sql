-- Yearly returns of each property type in each county, and which of them no other one beats.
WITH prices AS (
  SELECT county, property_type, year, quantile_cont(price, 0.5) AS price FROM valid_sales GROUP BY ALL
),
returns AS (
  SELECT n.county, n.property_type, n.year, ln(n.price / b.price) AS r
  FROM prices n LEFT JOIN prices b
    ON b.year = n.year - 1 AND b.property_type = n.property_type AND b.county IS NOT DISTINCT FROM n.county
),
homes AS (
  SELECT county, property_type, count(r) AS n_returns, avg(r) AS mean_return, stddev_samp(r) AS risk,
         min(r) AS worst_return,
         count(*) = (SELECT max(year) - min(year) + 1 FROM valid_sales) AND count(r) > 1 AS compared
  FROM returns GROUP BY ALL
)
SELECT county, property_type, n_returns, mean_return, risk, worst_return,
       CASE WHEN compared THEN NOT EXISTS (
         SELECT 1 FROM homes o
         WHERE o.compared AND o.mean_return >= h.mean_return AND o.risk <= h.risk
           AND (o.mean_return > h.mean_return OR o.risk < h.risk)
       ) END AS is_efficient
FROM homes h

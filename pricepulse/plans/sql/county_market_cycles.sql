-- Deepest fall of each county's twelve-month median price, from its peak, and the month of recovery.
WITH months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(date_of_transfer)) + INTERVAL 11 MONTH,
                                     date_trunc('month', max(date_of_transfer)), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM valid_sales
),
levels AS (
  SELECT county, m.month, quantile_cont(price, 0.5) AS level
  FROM months m JOIN valid_sales
    ON date_of_transfer >= m.month - INTERVAL 11 MONTH AND date_of_transfer < m.month + INTERVAL 1 MONTH
  GROUP BY county, m.month
),
falls AS (
  SELECT *, 1 - level / max(level) OVER (PARTITION BY county ORDER BY month) AS fall FROM levels
),
troughs AS (
  SELECT county, month AS trough_month, level AS trough_price, fall AS max_fall FROM falls
  QUALIFY row_number() OVER (PARTITION BY county ORDER BY fall DESC, month) = 1
),
peaks AS (
  SELECT t.*, l.month AS peak_month, l.level AS peak_price
  FROM troughs t JOIN levels l ON l.county IS NOT DISTINCT FROM t.county AND l.month <= t.trough_month
  QUALIFY row_number() OVER (PARTITION BY t.county ORDER BY l.level DESC, l.month) = 1
),
back AS (
  SELECT p.*, (SELECT min(l.month) FROM levels l WHERE l.county IS NOT DISTINCT FROM p.county
               AND l.month > p.trough_month AND l.level >= p.peak_price) AS recovery_month
  FROM peaks p
)
SELECT county, CASE WHEN max_fall > 0 THEN peak_month END AS peak_month,
       CASE WHEN max_fall > 0 THEN peak_price END AS peak_price,
       CASE WHEN max_fall > 0 THEN trough_month END AS trough_month,
       CASE WHEN max_fall > 0 THEN trough_price END AS trough_price, max_fall,
       CASE WHEN max_fall > 0 THEN recovery_month END AS recovery_month
FROM back

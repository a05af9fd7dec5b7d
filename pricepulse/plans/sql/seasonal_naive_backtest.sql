-- Errors of the value-12-rows-earlier forecast over each series' holdout months.
-- uses: forecast_split
WITH l AS (
  SELECT *, lag(value, 12) OVER (PARTITION BY series, county ORDER BY month) AS naive FROM forecast_split
)
SELECT series, county, avg(abs(value - naive)) AS mae,
       avg(CASE WHEN value <> 0 THEN abs(value - naive) / abs(value) END) AS mape
FROM l WHERE is_holdout
GROUP BY series, county

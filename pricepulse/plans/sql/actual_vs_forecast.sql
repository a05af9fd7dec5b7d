-- Actual national median prices and the naive forecast of the median-price holdout.
-- uses: monthly_kpis, monthly_by_county, forecast_split
SELECT month, CAST(median_price AS DOUBLE) AS median_price, 'Actual' AS series FROM monthly_kpis
UNION ALL
SELECT month, naive, 'Forecast'
FROM (
  SELECT *, lag(value, 12) OVER (PARTITION BY series, county ORDER BY month) AS naive
  FROM forecast_split WHERE series = 'median_price' AND county IS NULL
) WHERE is_holdout

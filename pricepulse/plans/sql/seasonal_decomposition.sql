-- uses: monthly_kpis
WITH t AS (
  SELECT month, sales_volume,
         CASE WHEN lag(sales_volume, 6) OVER w IS NOT NULL AND lead(sales_volume, 6) OVER w IS NOT NULL
              THEN (sum(sales_volume) OVER (w ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING)
                    - 0.5 * (lag(sales_volume, 6) OVER w + lead(sales_volume, 6) OVER w)) / 12.0 END AS trend
  FROM monthly_kpis WINDOW w AS (ORDER BY month)),
s AS (SELECT month(month) AS moy, avg(sales_volume - trend) AS raw FROM t GROUP BY 1),
i AS (SELECT moy, raw - avg(raw) OVER () AS seasonal FROM s)
SELECT t.month, t.sales_volume, t.trend, i.seasonal, t.sales_volume - t.trend - i.seasonal AS remainder
FROM t JOIN i ON i.moy = month(t.month) ORDER BY t.month

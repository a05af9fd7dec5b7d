-- The last 12 months of the monthly market series.
-- uses: monthly_kpis
SELECT * FROM (SELECT * FROM monthly_kpis ORDER BY month DESC LIMIT 12)

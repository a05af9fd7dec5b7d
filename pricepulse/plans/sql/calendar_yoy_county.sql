-- uses: monthly_by_county
WITH l AS (
  SELECT c.month, c.county, c.sales_volume, c.median_price,
         p.sales_volume AS vol_prev_year, p.median_price AS med_prev_year
  FROM monthly_by_county c
  LEFT JOIN monthly_by_county p
    ON p.month = CAST(c.month - INTERVAL 12 MONTH AS DATE) AND p.county IS NOT DISTINCT FROM c.county)
SELECT *, CAST(sales_volume - vol_prev_year AS DOUBLE) / nullif(vol_prev_year, 0) AS yoy_sales_volume,
       (median_price - med_prev_year) / nullif(med_prev_year, 0) AS yoy_median_price
FROM l ORDER BY month, county NULLS LAST

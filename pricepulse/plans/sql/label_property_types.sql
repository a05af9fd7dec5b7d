-- uses: property_type_kpis
SELECT property_type,
       coalesce(CASE trim(property_type) WHEN 'D' THEN 'Detached (D)' WHEN 'S' THEN 'Semi-detached (S)'
                WHEN 'T' THEN 'Terraced (T)' WHEN 'F' THEN 'Flat / Maisonette (F)' WHEN 'O' THEN 'Other (O)' END,
                trim(property_type)) AS property_type_label,
       sales_volume, median_price
FROM property_type_kpis

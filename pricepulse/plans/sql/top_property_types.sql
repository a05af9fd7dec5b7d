-- uses: property_type_kpis_extended
SELECT property_type, sales_volume, median_price, iqr_price, new_build_rate, freehold_rate
FROM property_type_kpis_extended ORDER BY sales_volume DESC, property_type LIMIT 10

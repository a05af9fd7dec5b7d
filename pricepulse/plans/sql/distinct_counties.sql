SELECT DISTINCT county FROM valid_sales WHERE county IS NOT NULL ORDER BY county

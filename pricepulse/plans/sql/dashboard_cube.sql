-- Volume, revenue and median price for every subset of the five dashboard filters.
SELECT concat_ws(',', CASE WHEN grouping(year) = 0 THEN 'year' END, CASE WHEN grouping(county) = 0 THEN 'county' END,
                 CASE WHEN grouping(property_type) = 0 THEN 'property_type' END,
                 CASE WHEN grouping(is_new_build) = 0 THEN 'is_new_build' END,
                 CASE WHEN grouping(is_freehold) = 0 THEN 'is_freehold' END) AS grouped_by,
       year, county, property_type, is_new_build, is_freehold,
       count(*) AS sales_volume, CAST(sum(price) AS BIGINT) AS total_revenue, quantile_cont(price, 0.5) AS median_price
FROM valid_sales
GROUP BY CUBE (year, county, property_type, is_new_build, is_freehold)
HAVING count(*) > 0

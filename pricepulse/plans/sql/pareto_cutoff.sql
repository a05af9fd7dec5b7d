-- uses: sales_concentration_county
SELECT CAST(min(rnk) FILTER (WHERE cum_share >= 0.8) AS BIGINT) AS counties_to_reach_80pct
FROM sales_concentration_county

-- uses: new_build_premium_by_type
SELECT property_type, new_build_premium_pct, n_new_build, n_existing FROM new_build_premium_by_type
ORDER BY new_build_premium_pct DESC NULLS LAST, property_type

-- uses: feature_table
SELECT row_number() OVER (ORDER BY ts NULLS LAST, obs_id) - 1 AS row_index, * EXCLUDE (ratio)
FROM feature_table
QUALIFY row_index < 5

-- uses: typed_readings
SELECT row_number() OVER (ORDER BY ts NULLS LAST, obs_id) - 1 AS row_index, obs_id, lot_id, ts
FROM typed_readings

-- Every reading with its position in its lot.
-- uses: typed_readings
SELECT lot_id, row_number() OVER (PARTITION BY lot_id ORDER BY ts NULLS LAST, obs_id) AS seq,
    obs_id, ts, ratio
FROM typed_readings

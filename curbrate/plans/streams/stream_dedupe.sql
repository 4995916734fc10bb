-- uses: timed_readings
WITH remembered AS (
    SELECT * FROM timed_readings
    QUALIFY coalesce(ts + INTERVAL 7 DAY
        > max(ts) OVER (ORDER BY batch_no RANGE UNBOUNDED PRECEDING EXCLUDE GROUP), true)
)
SELECT lot_id, ts, obs_id, batch_no, occupancy, capacity
FROM remembered
QUALIFY row_number() OVER (PARTITION BY lot_id, ts ORDER BY batch_no, received_at, obs_id) = 1

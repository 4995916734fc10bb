-- uses: clean_readings
SELECT lot_id, min(ts) AS first_ts, max(ts) AS last_ts, occupancy, count(*) AS readings
FROM (
    SELECT *, row_number() OVER (PARTITION BY lot_id ORDER BY ts)
        - row_number() OVER (PARTITION BY lot_id, occupancy ORDER BY ts) AS run
    FROM clean_readings
)
GROUP BY lot_id, occupancy, run
HAVING readings >= 5 AND last_ts >= first_ts + INTERVAL 4 HOUR

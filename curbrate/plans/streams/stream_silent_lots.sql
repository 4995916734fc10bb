-- uses: timed_readings
SELECT lot_id, ts AS last_ts, ts + INTERVAL 24 HOUR AS alert_ts
FROM (SELECT DISTINCT lot_id, ts FROM timed_readings)
QUALIFY alert_ts < coalesce(lead(ts) OVER (PARTITION BY lot_id ORDER BY ts), max(ts) OVER ())

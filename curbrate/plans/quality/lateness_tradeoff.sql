-- uses: complete_readings
WITH arrivals AS (
    SELECT lot_id, t,
        max(ts) OVER (ORDER BY received_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS stream_time
    FROM complete_readings
    WHERE lot_id IS NOT NULL
)
SELECT delay_hours, count(t) AS readings,
    count(*) FILTER (stream_time >= t + to_hours(delay_hours)) AS late_readings,
    count(DISTINCT (lot_id, t)) FILTER (stream_time >= t + to_hours(delay_hours)) AS late_lot_days
FROM (VALUES (0), (1), (6), (24), (72), (168)) delays(delay_hours) LEFT JOIN arrivals ON true
GROUP BY delay_hours

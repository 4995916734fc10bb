-- uses: complete_readings
WITH judged AS (
    SELECT batch_no, t, ts > received_at + INTERVAL 1 MINUTE AS ahead,
        max(ts) OVER earlier AS stream_time,
        max(if(ahead, NULL, ts)) OVER earlier AS guarded_time
    FROM complete_readings
    WHERE lot_id IS NOT NULL
    WINDOW earlier AS (ORDER BY batch_no RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
)
SELECT batch_no, stream_time, guarded_time, count(*) AS readings,
    count(*) FILTER (ahead) AS ahead_readings,
    count(*) FILTER (t <= stream_time) AS late_readings,
    count(*) FILTER (NOT ahead AND t <= stream_time AND (t <= guarded_time) IS NOT TRUE)
        AS saved_readings
FROM judged
GROUP BY batch_no, stream_time, guarded_time

-- uses: timed_readings
WITH queues AS (
    SELECT *, ts <= lag(ts) OVER (PARTITION BY lot_id ORDER BY ts) + INTERVAL 90 MINUTE AS continues
    FROM timed_readings
    WHERE queue_length >= 5
)
SELECT lot_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS readings,
    max(queue_length) AS peak_queue
FROM (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY lot_id ORDER BY ts) AS spell FROM queues
)
GROUP BY lot_id, spell
HAVING last_ts + INTERVAL 90 MINUTE < (SELECT max(ts) FROM queues)

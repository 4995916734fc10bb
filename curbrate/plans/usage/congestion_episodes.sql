-- uses: clean_readings
WITH marked AS (
    SELECT *, lag(utilization) OVER in_order >= 0.9
        AND ts <= lag(ts) OVER in_order + INTERVAL 2 HOUR AS continues
    FROM clean_readings
    WINDOW in_order AS (PARTITION BY lot_id ORDER BY ts)
), numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY lot_id ORDER BY ts) AS episode
    FROM marked
    WHERE utilization >= 0.9
)
SELECT lot_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS readings,
    max(utilization) AS peak_utilization, max(queue_length) AS peak_queue
FROM numbered
GROUP BY lot_id, episode

-- uses: linear_price, timed_readings
WITH deliveries AS (
    SELECT lot_id, min(ts) < max(max(ts)) OVER (
        PARTITION BY lot_id ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS is_late
    FROM timed_readings
    GROUP BY lot_id, batch_no
)
SELECT lot_id, count(*) AS readings, max(ts) AS last_ts, arg_max(p.price, seq) AS price,
    avg(p.price) AS mean_price,
    (SELECT count(*) FROM deliveries d WHERE d.lot_id = p.lot_id AND is_late) AS late_deliveries
FROM linear_price p
WHERE lot_id IS NOT NULL AND ts IS NOT NULL
GROUP BY lot_id

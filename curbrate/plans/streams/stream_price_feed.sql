-- uses: stream_linear_price, complete_readings
WITH counted AS (
    SELECT * FROM complete_readings
    QUALIFY t <= max(ts) OVER () AND coalesce(
        t > max(ts) OVER (ORDER BY batch_no RANGE UNBOUNDED PRECEDING EXCLUDE GROUP), true)
), figures AS (
    SELECT t,
        max(occupancy) AS occ_max, min(occupancy) AS occ_min, max(capacity) AS cap,
        sum(queue_length)::BIGINT AS queue_sum, count(*) AS queue_count,
        sum(traffic)::BIGINT AS traffic_sum, max(is_special_day) AS special_max,
        sum(vehicle_weight) AS vweight_sum
    FROM counted
    GROUP BY t
)
SELECT 'linear' AS model, lot_id, ts AS t, price FROM stream_linear_price
UNION ALL
SELECT 'demand', NULL, t,
    greatest(5, least(20, 10 + (
        (occ_max::DOUBLE + occ_min) / 2 / if(cap = 0, 1, cap)
        + (0.5 * queue_sum::DOUBLE - 0.3 * traffic_sum::DOUBLE + vweight_sum) / queue_count
        + 2 * special_max::DOUBLE
    ) / 10))
FROM figures

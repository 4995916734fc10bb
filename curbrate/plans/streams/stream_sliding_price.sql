-- uses: complete_readings
WITH windowed AS (
    SELECT * REPLACE (ts::DATE + to_hours(hour(ts) // 6 * 6 + unnest([6, 12, 18, 24])) AS t)
    FROM complete_readings
    WHERE lot_id IS NOT NULL
), figures AS (
    SELECT lot_id, t,
        max(occupancy) AS occ_max, min(occupancy) AS occ_min, max(capacity) AS cap,
        sum(queue_length)::BIGINT AS queue_sum, count(*) AS queue_count,
        sum(traffic)::BIGINT AS traffic_sum, max(is_special_day) AS special_max,
        sum(vehicle_weight) AS vweight_sum
    FROM windowed
    WHERE t <= (SELECT max(ts) FROM windowed)
    GROUP BY lot_id, t
)
SELECT lot_id, t, queue_count,
    greatest(5, least(20, 10 + (
        (occ_max::DOUBLE + occ_min) / 2 / if(cap = 0, 1, cap)
        + (0.5 * queue_sum::DOUBLE - 0.3 * traffic_sum::DOUBLE + vweight_sum) / queue_count
        + 2 * special_max::DOUBLE
    ) / 10)) AS price
FROM figures

-- uses: complete_readings
WITH placed AS (
    SELECT town, district, r.* FROM complete_readings r LEFT JOIN lots USING (lot_id)
), levels AS (
    SELECT 'district' AS area_level, * FROM placed
    UNION ALL SELECT 'town', * REPLACE (NULL AS district) FROM placed
    UNION ALL SELECT 'network', * REPLACE (NULL AS town, NULL AS district) FROM placed
), figures AS (
    SELECT area_level, town, district, t,
        max(occupancy) AS occ_max, min(occupancy) AS occ_min, max(capacity) AS cap,
        sum(queue_length)::BIGINT AS queue_sum, count(*) AS queue_count,
        sum(traffic)::BIGINT AS traffic_sum, max(is_special_day) AS special_max,
        sum(vehicle_weight) AS vweight_sum
    FROM levels
    GROUP BY area_level, town, district, t
)
SELECT area_level, town, district, t, queue_count,
    greatest(5, least(20, 10 + (
        (occ_max::DOUBLE + occ_min) / 2 / if(cap = 0, 1, cap)
        + (0.5 * queue_sum::DOUBLE - 0.3 * traffic_sum::DOUBLE + vweight_sum) / queue_count
        + 2 * special_max::DOUBLE
    ) / 10)) AS price
FROM figures

-- uses: stream_demand_price
WITH restated AS (
    SELECT t,
        max(occupancy) AS occ_max, min(occupancy) AS occ_min, max(capacity) AS cap,
        sum(queue_length)::BIGINT AS queue_sum, count(*) AS queue_count,
        sum(traffic)::BIGINT AS traffic_sum, max(is_special_day) AS special_max,
        sum(vehicle_weight) AS vweight_sum,
        greatest(5, least(20, 10 + (
            (occ_max::DOUBLE + occ_min) / 2 / if(cap = 0, 1, cap)
            + (0.5 * queue_sum::DOUBLE - 0.3 * traffic_sum::DOUBLE + vweight_sum) / queue_count
            + 2 * special_max::DOUBLE
        ) / 10)) AS price
    FROM streamed_lines
    GROUP BY t
)
SELECT t, r.queue_count AS all_lines, coalesce(p.queue_count, 0) AS published_lines,
    r.price AS restated_price, p.price AS published_price,
    CASE WHEN t > (SELECT max(ts) FROM streamed_lines) THEN 'open'
        WHEN published_lines = 0 THEN 'missed'
        WHEN published_lines < all_lines THEN 'short'
        ELSE 'complete' END AS status
FROM restated r LEFT JOIN stream_demand_price p USING (t)

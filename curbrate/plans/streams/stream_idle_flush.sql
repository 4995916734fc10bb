-- A day closes by the feed's time or, once the feed has ended, by the silence that follows.
-- uses: streamed_lines
WITH figures AS (
    SELECT t, max(ts) AS last_ts,
        max(occupancy) AS occ_max, min(occupancy) AS occ_min, max(capacity) AS cap,
        sum(queue_length)::BIGINT AS queue_sum, count(*) AS queue_count,
        sum(traffic)::BIGINT AS traffic_sum, max(is_special_day) AS special_max,
        sum(vehicle_weight) AS vweight_sum
    FROM streamed_lines
    WHERE stream_time IS NULL OR t > stream_time
    GROUP BY t
)
SELECT t, last_ts, queue_count,
    greatest(5, least(20, 10 + (
        (occ_max::DOUBLE + occ_min) / 2 / if(cap = 0, 1, cap)
        + (0.5 * queue_sum::DOUBLE - 0.3 * traffic_sum::DOUBLE + vweight_sum) / queue_count
        + 2 * special_max::DOUBLE
    ) / 10)) AS price
FROM figures

-- uses: demand_price_by_lot
WITH deliveries AS (
    SELECT lot_id, t, batch_no,
        max(occupancy) AS occ_max, min(occupancy) AS occ_min, max(capacity) AS cap,
        sum(queue_length)::BIGINT AS queue_sum, count(*) AS queue_count,
        sum(traffic)::BIGINT AS traffic_sum, max(is_special_day) AS special_max,
        sum(vehicle_weight) AS vweight_sum,
        greatest(5, least(20, 10 + (
            (occ_max::DOUBLE + occ_min) / 2 / if(cap = 0, 1, cap)
            + (0.5 * queue_sum::DOUBLE - 0.3 * traffic_sum::DOUBLE + vweight_sum) / queue_count
            + 2 * special_max::DOUBLE
        ) / 10)) AS own_price
    FROM complete_readings
    GROUP BY lot_id, t, batch_no
)
SELECT lot_id, t, d.queue_count, d.price, arg_min(own_price, batch_no) AS first_price,
    min(batch_no) AS first_batch, max(batch_no) AS last_batch, count(*) AS versions
FROM demand_price_by_lot d JOIN deliveries USING (lot_id, t)
GROUP BY lot_id, t, d.queue_count, d.price

-- uses: demand_price_by_lot
SELECT lot_id, t,
    (occ_max::DOUBLE + occ_min) / 2 / if(cap = 0, 1, cap) AS occupancy_term,
    0.5 * queue_sum::DOUBLE / queue_count AS queue_term,
    -0.3 * traffic_sum::DOUBLE / queue_count AS traffic_term,
    2 * special_max::DOUBLE AS special_term,
    vweight_sum / queue_count AS vehicle_term,
    occupancy_term + queue_term + traffic_term + special_term + vehicle_term AS demand,
    10 + demand / 10 AS raw_price,
    price
FROM demand_price_by_lot

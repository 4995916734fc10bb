-- uses: demand_terms
SELECT lot_id, t, vehicle_type,
    (SELECT count(*) FROM complete_readings r
        WHERE r.lot_id = d.lot_id AND r.t = d.t AND r.vehicle_type = v.vehicle_type) AS readings,
    greatest(5, least(20,
        10 + (occupancy_term + queue_term + traffic_term + special_term + weight) / 10)) AS price
FROM demand_terms d,
    (VALUES ('cycle', 0.3), ('bike', 0.5), ('car', 1.0), ('truck', 1.5)) v(vehicle_type, weight)

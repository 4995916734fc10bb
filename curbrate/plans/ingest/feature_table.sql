-- uses: typed_readings
SELECT obs_id, lot_id, ts, occupancy, capacity, queue_length, traffic, is_special_day,
    vehicle_weight, ratio
FROM typed_readings

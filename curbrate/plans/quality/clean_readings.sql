-- uses: timed_readings
SELECT lot_id, ts, obs_id, occupancy, capacity, queue_length, traffic, is_special_day,
    vehicle_weight, least(occupancy / capacity, 1) AS utilization,
    count(DISTINCT obs_id) OVER (PARTITION BY lot_id, ts) AS versions
FROM timed_readings
WHERE occupancy >= 0 AND capacity > 0
QUALIFY row_number() OVER (PARTITION BY lot_id, ts ORDER BY received_at DESC, obs_id DESC) = 1

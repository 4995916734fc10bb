-- uses: typed_readings
SELECT obs_id, lot_id, batch_no, concat_ws(',',
    if(lot_id IS NULL, 'no_lot', NULL),
    CASE WHEN last_updated_date IS NULL OR last_updated_time IS NULL THEN 'no_time'
        WHEN ts IS NULL THEN 'bad_time' END,
    if(occupancy IS NULL, 'no_occupancy', NULL),
    if(capacity IS NULL, 'no_capacity', NULL),
    if(queue_length IS NULL, 'no_queue', NULL),
    if(is_special_day IS NULL, 'no_special_day', NULL),
    if(traffic IS NULL, 'bad_traffic', NULL),
    if(vehicle_weight IS NULL, 'bad_vehicle', NULL)
) AS reasons
FROM typed_readings
WHERE reasons <> ''

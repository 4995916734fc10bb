-- uses: schema_conform
SELECT line_id, ts AS t, ts::DATE || 'T00:00:00' AS day_key, occupancy, capacity, queue_length,
    traffic, is_special_day, vehicle_weight
FROM schema_conform
WHERE reason IS NULL

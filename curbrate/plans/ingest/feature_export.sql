-- uses: typed_readings
SELECT ts::VARCHAR AS "Timestamp", occupancy AS "Occupancy", capacity AS "Capacity",
    queue_length AS "QueueLength", traffic AS "Traffic", is_special_day AS "IsSpecialDay",
    vehicle_weight AS "VehicleWeight"
FROM typed_readings

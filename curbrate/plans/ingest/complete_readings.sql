-- The readings that have all seven features, with the end t of their day.
-- uses: typed_readings
SELECT *, (ts::DATE + 1)::TIMESTAMP AS t
FROM typed_readings
WHERE ts IS NOT NULL AND occupancy IS NOT NULL AND capacity IS NOT NULL
    AND queue_length IS NOT NULL AND traffic IS NOT NULL AND is_special_day IS NOT NULL
    AND vehicle_weight IS NOT NULL

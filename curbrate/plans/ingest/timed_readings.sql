-- The readings that have a lot and a time.
-- uses: typed_readings
SELECT * FROM typed_readings WHERE lot_id IS NOT NULL AND ts IS NOT NULL

-- The uploaded readings, numbered within their files, with an id that breaks ties in time.
-- uses: csv_readings
SELECT * REPLACE (row_number() OVER (PARTITION BY file_id ORDER BY record_no) AS record_no),
    row_number() OVER (ORDER BY occupancy, capacity, file_id, csv_readings.record_no) AS obs_id
FROM csv_readings

-- uses: csv_readings
SELECT * EXCLUDE (record_no, header, fields) FROM csv_readings

-- The uploaded readings stand in for the table of raw readings.
-- uses: csv_scan as lot_readings, demand_price
SELECT row_number() OVER (ORDER BY t) AS seq, t, queue_count, price
FROM demand_price
WHERE t <= (SELECT max(ts) FROM complete_readings)

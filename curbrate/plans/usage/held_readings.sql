-- Every clean reading with the time until which it holds.
-- uses: clean_readings
SELECT *, least(lead(ts) OVER (PARTITION BY lot_id ORDER BY ts), ts + INTERVAL 2 HOUR) AS held_to
FROM clean_readings

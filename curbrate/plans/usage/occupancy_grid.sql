-- uses: held_readings
SELECT lot_id, mark, occupancy, capacity, date_diff('second', ts, mark) AS age_seconds
FROM (
    SELECT *, unnest(range(date_trunc('hour', ts), held_to, INTERVAL 30 MINUTE)) AS mark
    FROM held_readings
)
WHERE mark >= ts

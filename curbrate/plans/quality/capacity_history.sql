-- uses: clean_readings
WITH periods AS (
    SELECT lot_id, min(ts) AS valid_from, capacity, count(*) AS readings
    FROM (
        SELECT *, row_number() OVER (PARTITION BY lot_id ORDER BY ts)
            - row_number() OVER (PARTITION BY lot_id, capacity ORDER BY ts) AS run
        FROM clean_readings
    )
    GROUP BY lot_id, capacity, run
)
SELECT lot_id, valid_from, lead(valid_from) OVER in_order AS valid_to, capacity,
    lag(capacity) OVER in_order AS previous_capacity, readings
FROM periods
WINDOW in_order AS (PARTITION BY lot_id ORDER BY valid_from)

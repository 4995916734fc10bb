WITH reporting AS (
    SELECT system_code_number AS lot_id, count(*) AS sent, max(capacity) AS reported_capacity
    FROM lot_readings
    WHERE system_code_number IS NOT NULL
    GROUP BY system_code_number
)
SELECT lot_id, coalesce(sent, 0) AS readings, reported_capacity, listed_capacity,
    CASE WHEN lots.lot_id IS NULL THEN 'unlisted'
        WHEN sent IS NULL THEN 'silent'
        WHEN reported_capacity IS NULL OR listed_capacity IS NULL THEN 'capacity_unknown'
        WHEN reported_capacity <> listed_capacity THEN 'capacity_differs'
        ELSE 'ok' END AS status
FROM reporting FULL JOIN lots USING (lot_id)

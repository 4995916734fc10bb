-- By bisection.
-- uses: clean_readings
WITH RECURSIVE loads AS (
    SELECT lot_id, sum(utilization) OVER (PARTITION BY lot_id ORDER BY ts) AS total
    FROM clean_readings
), bracket(lot_id, halvings, low, high) AS (
    SELECT DISTINCT lot_id, 0, 0::DOUBLE, 2::DOUBLE FROM loads
    UNION ALL
    SELECT lot_id, halvings + 1, if(reached, low, middle), if(reached, middle, high)
    FROM (
        SELECT lot_id, halvings, low, high, (low + high) / 2 AS middle,
            avg(least(50, 10 + (low + high) / 2 * total)) >= 20 AS reached
        FROM bracket JOIN loads USING (lot_id)
        WHERE halvings < 55
        GROUP BY lot_id, halvings, low, high
    )
)
SELECT lot_id, count(*) AS readings, high AS step_size,
    avg(least(50, 10 + high * total)) AS mean_price
FROM bracket JOIN loads USING (lot_id)
WHERE halvings = 55
GROUP BY lot_id, high

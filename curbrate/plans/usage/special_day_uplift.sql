-- uses: clean_readings
WITH slots AS (
    SELECT lot_id, avg(utilization) FILTER (is_special_day = 1) AS special,
        avg(utilization) FILTER (is_special_day = 0) AS ordinary
    FROM clean_readings
    GROUP BY lot_id, hour(ts), isodow(ts) > 5
)
SELECT lot_id, count(*) AS slots, avg(special) AS special_utilization,
    avg(ordinary) AS ordinary_utilization,
    special_utilization / nullif(ordinary_utilization, 0) AS uplift
FROM slots
WHERE special IS NOT NULL AND ordinary IS NOT NULL
GROUP BY lot_id

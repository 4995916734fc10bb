-- uses: clean_readings, sightings
WITH rates AS (
    SELECT lot_id, observed_at::DATE AS reading_date, ln(hourly_rate) AS x
    FROM sightings
    QUALIFY row_number() OVER (
        PARTITION BY lot_id, reading_date ORDER BY observed_at DESC, rate_id DESC) = 1
), uses AS (
    SELECT lot_id, ts::DATE AS reading_date, ln(nullif(avg(utilization), 0)) AS y
    FROM clean_readings
    GROUP BY lot_id, reading_date
), centred AS (
    SELECT town, lot_id, x - avg(x) OVER lot AS dx, y - avg(y) OVER lot AS dy
    FROM rates JOIN uses USING (lot_id, reading_date) JOIN lots USING (lot_id)
    WHERE town IS NOT NULL AND y IS NOT NULL
    WINDOW lot AS (PARTITION BY lot_id)
    QUALIFY count(DISTINCT x) OVER lot >= 2
)
SELECT town, count(DISTINCT lot_id) AS lot_count, count(*) AS lot_days,
    sum(dx * dy) / sum(dx * dx) AS elasticity
FROM centred
GROUP BY town

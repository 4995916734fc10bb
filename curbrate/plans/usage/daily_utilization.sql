-- uses: held_readings
WITH parts AS (
    SELECT lot_id, utilization, ts::DATE AS reading_date,
        date_diff('second', ts, least(held_to, (ts::DATE + 1)::TIMESTAMP)) AS held
    FROM held_readings
    UNION ALL
    SELECT lot_id, utilization, ts::DATE + 1,
        date_diff('second', (ts::DATE + 1)::TIMESTAMP, held_to)
    FROM held_readings
)
SELECT lot_id, reading_date, sum(held)::BIGINT AS covered_seconds,
    sum(held * utilization) / sum(held) AS mean_utilization,
    sum(if(utilization >= 0.9, held, 0))::BIGINT AS congested_seconds,
    sum(if(utilization < 0.3, held, 0))::BIGINT AS underused_seconds
FROM parts
WHERE held > 0
GROUP BY lot_id, reading_date

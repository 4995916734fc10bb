-- uses: linear_price, competitor_price
WITH trials AS (
    SELECT DISTINCT trial_id, lot_id, hour_start, tried_rate,
        least(occupancy / capacity, 1) AS utilization
    FROM price_trials
    WHERE lot_id IS NOT NULL AND hour_start IS NOT NULL AND occupancy >= 0 AND capacity > 0
), rates(below, tried_rate, above) AS (
    VALUES (0, 5, 7), (5, 7, 10), (7, 10, 14), (10, 14, 20), (14, 20, 99)
), stamps AS (
    SELECT 'linear' AS model, lot_id, ts, arg_max(price, seq) AS price
    FROM linear_price WHERE ts IS NOT NULL GROUP BY lot_id, ts
    UNION ALL SELECT 'demand', lot_id, t, own_price FROM competitor_price
    UNION ALL SELECT 'competitor', lot_id, t, price FROM competitor_price
), quoted AS (
    SELECT asks.*, coalesce(price, 10) AS quote, least(greatest(quote, 5), 20) AS held,
        greatest(0, least(
            (held - below) / (tried_rate - below), (above - held) / (above - tried_rate)
        )) AS nearness
    FROM (
        SELECT *, unnest(['flat', 'linear', 'demand', 'competitor']) AS model
        FROM trials JOIN rates USING (tried_rate)
    ) asks
    ASOF LEFT JOIN stamps
        ON stamps.model = asks.model AND stamps.lot_id = asks.lot_id AND hour_start >= ts
)
SELECT model, town, count(*) AS trials, avg(quote) AS mean_quote, sum(nearness) AS weight,
    if(weight < 0.001, NULL, sum(nearness * utilization) / weight) AS mean_utilization,
    if(weight < 0.001, NULL, sum(if(utilization < 0.3, nearness, 0)) / weight) AS underused_share,
    if(weight < 0.001, NULL, sum(if(utilization >= 0.9, nearness, 0)) / weight) AS congested_share
FROM quoted LEFT JOIN lots USING (lot_id)
GROUP BY model, town

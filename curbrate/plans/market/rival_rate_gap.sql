-- uses: demand_price_by_lot, nearby_lots, sightings
WITH seen AS (
    SELECT d.lot_id, t, hourly_rate
    FROM demand_price_by_lot d
    JOIN nearby_lots n ON n.lot_id = d.lot_id
    JOIN sightings s
        ON s.lot_id = n.neighbour_id AND observed_at <= t AND observed_at > t - INTERVAL 7 DAY
    QUALIFY row_number() OVER (
        PARTITION BY d.lot_id, t, neighbour_id ORDER BY observed_at DESC, rate_id DESC) = 1
)
SELECT lot_id, t, price, count(hourly_rate) AS rivals, min(hourly_rate) AS lowest_rate,
    median(hourly_rate) AS median_rate, price / median_rate AS price_ratio
FROM demand_price_by_lot LEFT JOIN seen USING (lot_id, t)
GROUP BY lot_id, t, price

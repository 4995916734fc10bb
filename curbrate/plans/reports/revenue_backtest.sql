-- uses: held_readings, linear_price, demand_price_by_lot
WITH quotes AS (
    SELECT lot_id, ts, arg_max(price, seq) AS quoted FROM linear_price GROUP BY lot_id, ts
), parked AS (
    SELECT lot_id, ts, quoted, least(occupancy, capacity) * (epoch(held_to - ts) / 3600) AS held
    FROM held_readings JOIN quotes USING (lot_id, ts)
)
SELECT p.lot_id, sum(held) AS vehicle_hours, sum(held * 10) AS flat_revenue,
    sum(held * quoted) AS linear_revenue, sum(held * coalesce(price, 10)) AS demand_revenue
FROM parked p ASOF LEFT JOIN demand_price_by_lot d ON d.lot_id = p.lot_id AND d.t <= p.ts
GROUP BY p.lot_id

-- uses: timed_readings, demand_price_by_lot
SELECT obs_id, r.lot_id, ts, d.t AS price_t, coalesce(price, 10) AS price
FROM timed_readings r ASOF LEFT JOIN demand_price_by_lot d ON d.lot_id = r.lot_id AND d.t <= r.ts

-- uses: demand_price_by_lot
SELECT lot_id, ts AS last_ts, occupancy, capacity, queue_length, t, queue_count, price
FROM complete_readings JOIN demand_price_by_lot USING (lot_id, t)
QUALIFY row_number() OVER (PARTITION BY lot_id ORDER BY ts DESC, obs_id DESC) = 1

-- uses: demand_price_by_lot
SELECT lot_id, t, row_number() OVER days AS seq, price, lag(price) OVER days AS previous_price,
    date_diff('day', lag(t) OVER days, t)::INTEGER AS gap_days,
    avg(price) OVER (days RANGE INTERVAL 6 DAY PRECEDING) AS week_mean
FROM demand_price_by_lot
WINDOW days AS (PARTITION BY lot_id ORDER BY t)

-- uses: demand_price_by_lot
SELECT town, t,
    row_number() OVER (PARTITION BY town, t ORDER BY round(price, 9) DESC, lot_id)::INT AS place,
    lot_id, price, avg(price) OVER (PARTITION BY town, t) AS town_mean
FROM demand_price_by_lot JOIN lots USING (lot_id)
WHERE town IS NOT NULL
QUALIFY place <= 3

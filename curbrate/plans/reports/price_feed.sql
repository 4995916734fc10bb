-- uses: linear_price, demand_price
SELECT 'linear' AS model, lot_id, ts AS t, price FROM linear_price
UNION ALL
SELECT 'demand', NULL, t, price FROM demand_price

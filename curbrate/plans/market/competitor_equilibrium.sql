-- Each iteration cuts the error to a quarter, so 25 leave none that a double could show.
-- uses: demand_price_by_lot, nearby_lots
WITH RECURSIVE settling(iteration, lot_id, t, own_price, price) AS (
    SELECT 0, lot_id, t, price, price FROM demand_price_by_lot
    UNION ALL
    SELECT own.iteration + 1, own.lot_id, own.t, own.own_price,
        coalesce(0.75 * own.own_price + 0.25 * avg(rival.price), own.own_price)
    FROM settling own
    LEFT JOIN nearby_lots n ON n.lot_id = own.lot_id
    LEFT JOIN settling rival ON rival.lot_id = n.neighbour_id AND rival.t = own.t
    WHERE own.iteration < 25
    GROUP BY own.iteration, own.lot_id, own.t, own.own_price
)
SELECT lot_id, t, own_price, price FROM settling WHERE iteration = 25

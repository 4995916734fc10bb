-- uses: demand_price_by_lot, lot_weights
SELECT own.lot_id, own.t, own.price AS own_price,
    coalesce(sum(n.weight) FILTER (rival.price IS NOT NULL), 0) AS pressure,
    greatest(5, least(20, own_price
        + 0.25 * coalesce(sum(n.weight * (rival.price - own.price)), 0) / greatest(pressure, 1)
    )) AS price
FROM demand_price_by_lot own
LEFT JOIN lot_weights n ON n.lot_id = own.lot_id
LEFT JOIN demand_price_by_lot rival ON rival.lot_id = n.neighbour_id AND rival.t = own.t
GROUP BY own.lot_id, own.t, own.price

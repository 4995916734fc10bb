-- uses: demand_price_by_lot, nearby_lots
SELECT own.lot_id, own.t, own.price AS own_price, count(rival.price) AS competitors,
    avg(rival.price) AS competitor_mean,
    if(competitors = 0, own_price,
        greatest(5, least(20, 0.75 * own_price + 0.25 * competitor_mean))) AS price
FROM demand_price_by_lot own
LEFT JOIN nearby_lots n ON n.lot_id = own.lot_id
LEFT JOIN demand_price_by_lot rival ON rival.lot_id = n.neighbour_id AND rival.t = own.t
GROUP BY own.lot_id, own.t, own.price

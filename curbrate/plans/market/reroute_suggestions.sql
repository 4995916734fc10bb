-- uses: occupancy_grid, demand_price_by_lot, nearby_lots
WITH offers AS (
    SELECT g.lot_id AS target_id, mark, coalesce(price, 10) AS target_price,
        capacity - occupancy AS free_spaces
    FROM occupancy_grid g ASOF LEFT JOIN demand_price_by_lot d ON d.lot_id = g.lot_id AND t <= mark
    WHERE occupancy < capacity
)
SELECT g.lot_id, g.mark, target_id, target_price, free_spaces
FROM occupancy_grid g
LEFT JOIN nearby_lots n ON n.lot_id = g.lot_id
LEFT JOIN offers o ON o.target_id = n.neighbour_id AND o.mark = g.mark
WHERE occupancy >= capacity
QUALIFY row_number() OVER (
    PARTITION BY g.lot_id, g.mark
    ORDER BY round(target_price, 9) NULLS LAST, free_spaces DESC, target_id) = 1

-- uses: nearby_lots
WITH RECURSIVE reached(lot_id, other_id) AS (
    SELECT lot_id, lot_id FROM lots
    UNION
    SELECT r.lot_id, n.neighbour_id FROM reached r JOIN nearby_lots n ON n.lot_id = r.other_id
)
SELECT lot_id, min(other_id) AS market_id, count(*) AS market_size FROM reached GROUP BY lot_id

-- How much each neighbour counts: 1 on the spot, falling with the squared straight distance to 0.
-- uses: nearby_lots
SELECT lot_id, neighbour_id,
    1 - pow(sin(distance_m / (2 * 6371000)) / sin(500 / (2 * 6371000)), 2) AS weight
FROM nearby_lots

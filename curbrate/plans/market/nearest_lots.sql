-- uses: lot_distances
SELECT lot_id,
    row_number() OVER (PARTITION BY lot_id ORDER BY round(distance_m, 3), neighbour_id)::INTEGER
        AS place,
    neighbour_id, distance_m
FROM lot_distances
QUALIFY place <= 3

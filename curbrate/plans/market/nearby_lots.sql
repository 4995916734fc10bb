-- uses: lot_distances
SELECT * FROM lot_distances WHERE distance_m <= 500

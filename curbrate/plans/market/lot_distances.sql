-- The haversine distance of every two located lots.
WITH located AS (
    SELECT lot_id, radians(latitude) AS north, radians(longitude) AS east
    FROM lots
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
SELECT a.lot_id, b.lot_id AS neighbour_id, 2 * 6371000 * asin(least(1, sqrt(
    pow(sin((a.north - b.north) / 2), 2)
    + cos(a.north) * cos(b.north) * pow(sin((a.east - b.east) / 2), 2)
))) AS distance_m
FROM located a JOIN located b ON a.lot_id <> b.lot_id

-- uses: clean_readings
WITH centred AS (
    SELECT lot_id, ts, occupancy, median(occupancy::DOUBLE) OVER slot AS median_occupancy
    FROM clean_readings
    WINDOW slot AS (PARTITION BY lot_id, hour(ts), isodow(ts) > 5)
    QUALIFY count(*) OVER slot >= 10
)
SELECT *, median(abs(occupancy - median_occupancy)) OVER slot AS median_deviation,
    abs(occupancy - median_occupancy) / greatest(median_deviation, 1) AS score
FROM centred
WINDOW slot AS (PARTITION BY lot_id, hour(ts), isodow(ts) > 5)
QUALIFY score > 6

-- uses: occupancy_grid
WITH loads AS (
    SELECT town, mark::DATE AS reading_date, mark,
        sum(least(occupancy, capacity))::BIGINT AS parked,
        (sum(capacity) - parked)::BIGINT AS free_spaces, count(*) AS lot_count,
        count(*) FILTER (occupancy >= capacity) AS full_lots
    FROM occupancy_grid JOIN lots USING (lot_id)
    WHERE town IS NOT NULL
    GROUP BY town, mark
)
SELECT * FROM loads
QUALIFY row_number() OVER (PARTITION BY town, reading_date ORDER BY parked DESC, mark) = 1

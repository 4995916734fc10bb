-- uses: typed_readings
WITH releases AS (
    SELECT batch_no, row_number() OVER (ORDER BY batch_no DESC) <= 3 AS retained
    FROM lot_readings
    GROUP BY batch_no
)
SELECT releases.batch_no, ts::DATE AS reading_date, count(*) AS readings,
    count(*) FILTER (ts IS NOT NULL AND list_count(
        [occupancy, capacity, queue_length, traffic, is_special_day, vehicle_weight]) = 6
    ) AS complete_readings,
    count(*) FILTER (r.batch_no = releases.batch_no) AS added_readings, retained
FROM releases JOIN typed_readings r ON r.batch_no <= releases.batch_no
GROUP BY releases.batch_no, reading_date, retained

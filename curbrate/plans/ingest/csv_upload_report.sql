-- uses: csv_readings
WITH known AS (
    SELECT ['SystemCodeNumber', 'LastUpdatedDate', 'LastUpdatedTime', 'Occupancy', 'Capacity',
        'QueueLength', 'TrafficConditionNearby', 'IsSpecialDay', 'VehicleType'] AS headers
), files AS (
    SELECT file_id, header, count(*) - 1 AS records FROM csv_records GROUP BY ALL
), contents AS (
    SELECT file_id, count(*) AS readings, list_sort(list((
        system_code_number, last_updated_date, last_updated_time, occupancy, capacity,
        queue_length, traffic_condition_nearby, is_special_day, vehicle_type))) AS held
    FROM csv_readings
    GROUP BY file_id
), copies AS (
    SELECT file_id, readings, nullif(min(file_id) OVER (PARTITION BY held), file_id) AS copy_of
    FROM contents
)
SELECT file_id, file_name, coalesce(copies.readings, 0) AS readings,
    records - coalesce(copies.readings, 0) AS quarantined,
    coalesce(array_to_string(
        list_filter(headers, lambda name: NOT list_contains(header, name)), ','), ''
    ) AS missing_headers,
    len(list_filter(list_distinct(header), lambda name: NOT list_contains(headers, name)))
        AS unknown_headers,
    copy_of
FROM files JOIN reading_files USING (file_id) LEFT JOIN copies USING (file_id), known

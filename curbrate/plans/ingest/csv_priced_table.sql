-- uses: csv_records, numbered_csv_readings as lot_readings, typed_readings, linear_price
WITH cells AS (
    SELECT file_id, record_no, column_name, fields[list_position(header, column_name)] AS field
    FROM (
        SELECT *, unnest(list_distinct(header)) AS column_name FROM numbered_csv_readings
    )
    WHERE field <> '' AND column_name NOT IN (
        'SystemCodeNumber', 'LastUpdatedDate', 'LastUpdatedTime', 'Occupancy', 'Capacity',
        'QueueLength', 'TrafficConditionNearby', 'IsSpecialDay', 'VehicleType'
    )
), typed AS (
    SELECT *, CASE
        WHEN bool_and(regexp_full_match(field, '-?[0-9]{1,18}')) OVER named THEN 'bigint'
        WHEN bool_and(regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?')) OVER named THEN 'double'
        ELSE 'string'
    END AS inferred_type
    FROM cells
    WINDOW named AS (PARTITION BY column_name)
)
SELECT file_id, record_no, r.lot_id, r.ts, occupancy, capacity, queue_length, traffic,
    is_special_day, vehicle_weight, price, column_name, inferred_type,
    if(inferred_type = 'bigint', field, NULL)::BIGINT AS bigint_value,
    if(inferred_type = 'double', field, NULL)::DOUBLE AS double_value,
    if(inferred_type = 'string', field, NULL) AS string_value
FROM typed_readings r
JOIN linear_price USING (obs_id)
LEFT JOIN typed USING (file_id, record_no)

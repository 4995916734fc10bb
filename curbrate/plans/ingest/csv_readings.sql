-- The records that fit their header, bound to the columns of a raw reading.
-- uses: csv_records
WITH bound AS (
    SELECT *, list_transform(
        ['SystemCodeNumber', 'LastUpdatedDate', 'LastUpdatedTime', 'Occupancy', 'Capacity',
            'QueueLength', 'TrafficConditionNearby', 'IsSpecialDay', 'VehicleType'],
        lambda name: nullif(fields[list_position(header, name)], '')
    ) AS texts
    FROM csv_records
    WHERE record_no > 1 AND len(fields) = len(header)
), typed AS (
    SELECT *, list_transform(
        texts, lambda text: try_cast(regexp_extract(text, '^(-?[0-9]{1,18})(\.0)?$', 1) AS BIGINT)
    ) AS numbers
    FROM bound
)
SELECT file_id, record_no, header, fields,
    texts[1] AS system_code_number, texts[2] AS last_updated_date,
    texts[3] AS last_updated_time, numbers[4] AS occupancy, numbers[5] AS capacity,
    numbers[6] AS queue_length, texts[7] AS traffic_condition_nearby,
    numbers[8] AS is_special_day, texts[9] AS vehicle_type
FROM typed

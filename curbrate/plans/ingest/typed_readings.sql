-- Every raw reading with its features.
SELECT *,
    system_code_number AS lot_id,
    CASE WHEN regexp_full_match(last_updated_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
        AND NOT ends_with(last_updated_date, '0000')
        AND regexp_full_match(last_updated_time, '([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]')
        THEN try_strptime(last_updated_date || ' ' || last_updated_time, '%d-%m-%Y %H:%M:%S')
    END AS ts,
    CASE traffic_condition_nearby WHEN 'low' THEN 1 WHEN 'average' THEN 2 WHEN 'high' THEN 3
    END::BIGINT AS traffic,
    CASE vehicle_type
        WHEN 'cycle' THEN 0.3 WHEN 'bike' THEN 0.5 WHEN 'car' THEN 1.0 WHEN 'truck' THEN 1.5
    END::DOUBLE AS vehicle_weight,
    occupancy / if(capacity = 0, 1, capacity) AS ratio
FROM lot_readings

-- uses: typed_readings
SELECT field, label, count(*) AS readings, count(DISTINCT lot_id) AS lot_count,
    min(received_at) AS first_received, max(received_at) AS last_received
FROM (
    SELECT 'traffic' AS field, traffic_condition_nearby AS label, lot_id, received_at
    FROM typed_readings WHERE traffic IS NULL
    UNION ALL
    SELECT 'vehicle', vehicle_type, lot_id, received_at
    FROM typed_readings WHERE vehicle_weight IS NULL
)
GROUP BY field, label

-- uses: lot_stream, nearby_lots
WITH RECURSIVE kept AS (
    SELECT * FROM lot_stream
    WHERE t <= last_watermark AND coalesce(t > watermark, true)
    QUALIFY row_number() OVER (PARTITION BY lot_id, ts ORDER BY received_at DESC, obs_id DESC) = 1
), days AS (
    SELECT lot_id, t, count(*) AS readings,
        (max(occupancy)::DOUBLE + min(occupancy)) / 2 / if(max(capacity) = 0, 1, max(capacity))
            + 0.5 * avg(queue_length) - 0.3 * avg(traffic) + 2 * max(is_special_day) AS demand
    FROM kept
    GROUP BY lot_id, t
), own AS (
    SELECT lot_id, t, vehicle_type, readings,
        greatest(5, least(20, 10 + (demand + weight) / 10)) AS own_price
    FROM days,
        (VALUES ('cycle', 0.3), ('bike', 0.5), ('car', 1.0), ('truck', 1.5)) v(vehicle_type, weight)
), targets AS (
    SELECT own.*, count(rival.own_price) AS competitors,
        coalesce(0.75 * own.own_price + 0.25 * avg(rival.own_price), own.own_price) AS target_price,
        row_number() OVER (PARTITION BY own.lot_id, own.vehicle_type ORDER BY own.t) AS seq
    FROM own
    LEFT JOIN nearby_lots n ON n.lot_id = own.lot_id
    LEFT JOIN own rival
        ON (rival.lot_id, rival.t, rival.vehicle_type) = (n.neighbour_id, own.t, own.vehicle_type)
    GROUP BY own.lot_id, own.t, own.vehicle_type, own.readings, own.own_price
), walk(lot_id, vehicle_type, seq, price) AS (
    SELECT DISTINCT lot_id, vehicle_type, 0::BIGINT, 10::DOUBLE FROM targets
    UNION ALL
    SELECT s.lot_id, s.vehicle_type, s.seq,
        greatest(0.98 * w.price, least(1.02 * w.price, s.target_price))
    FROM walk w JOIN targets s
        ON s.lot_id = w.lot_id AND s.vehicle_type = w.vehicle_type AND s.seq = w.seq + 1
)
SELECT * EXCLUDE (seq) FROM targets JOIN walk USING (lot_id, vehicle_type, seq)

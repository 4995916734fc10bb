-- uses: timed_readings
WITH RECURSIVE ranked AS (
    SELECT DISTINCT lot_id, ts, obs_id, ratio, batch_no,
        dense_rank() OVER (PARTITION BY lot_id ORDER BY ts, obs_id) AS place
    FROM timed_readings
), in_order AS (
    SELECT * FROM ranked
    QUALIFY place > coalesce(max(place) OVER (
        PARTITION BY lot_id ORDER BY batch_no RANGE UNBOUNDED PRECEDING EXCLUDE GROUP), 0)
), steps AS (
    SELECT *, row_number() OVER (PARTITION BY lot_id ORDER BY place) AS seq FROM in_order
), walk(obs_id, lot_id, ts, price, seq) AS (
    SELECT DISTINCT NULL::BIGINT, lot_id, NULL::TIMESTAMP, 10::DOUBLE, 0::BIGINT FROM steps
    UNION ALL
    SELECT s.obs_id, s.lot_id, s.ts,
        if(s.ratio IS NULL, 5, greatest(5, least(50, w.price + 2 * s.ratio))), s.seq
    FROM walk w JOIN steps s ON s.lot_id = w.lot_id AND s.seq = w.seq + 1
)
SELECT * EXCLUDE (seq) FROM walk WHERE seq > 0

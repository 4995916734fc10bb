-- uses: linear_steps
WITH RECURSIVE walk(lot_id, seq, obs_id, ts, price) AS (
    SELECT DISTINCT lot_id, 0::BIGINT, NULL::BIGINT, NULL::TIMESTAMP, 10::DOUBLE FROM linear_steps
    UNION ALL
    SELECT s.lot_id, s.seq, s.obs_id, s.ts,
        if(s.ratio IS NULL, 5, greatest(5, least(50, w.price + 2 * s.ratio)))
    FROM walk w JOIN linear_steps s ON s.lot_id IS NOT DISTINCT FROM w.lot_id AND s.seq = w.seq + 1
)
SELECT * FROM walk WHERE seq > 0

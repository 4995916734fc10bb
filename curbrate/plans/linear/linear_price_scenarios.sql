-- uses: linear_steps, finite_settings
WITH RECURSIVE walk(setting_id, step_size, floor_price, ceiling_price, lot_id, seq, price) AS (
    SELECT DISTINCT setting_id, step_size, floor_price, ceiling_price, lot_id, 0::BIGINT,
        start_price
    FROM finite_settings, linear_steps
    UNION ALL
    SELECT setting_id, step_size, floor_price, ceiling_price, s.lot_id, s.seq,
        if(s.ratio IS NULL, floor_price,
            greatest(floor_price, least(ceiling_price, w.price + step_size * s.ratio)))
    FROM walk w JOIN linear_steps s ON s.lot_id IS NOT DISTINCT FROM w.lot_id AND s.seq = w.seq + 1
)
SELECT setting_id, lot_id, count(*) AS readings, avg(price) AS mean_price,
    arg_max(price, seq) AS final_price,
    count(*) FILTER (abs(price - ceiling_price) <= 1e-6) AS ceiling_readings,
    min(seq) FILTER (abs(price - ceiling_price) <= 1e-6) AS first_ceiling_seq
FROM walk
WHERE seq > 0
GROUP BY setting_id, lot_id

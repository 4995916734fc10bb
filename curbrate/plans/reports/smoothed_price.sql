-- uses: price_series
WITH RECURSIVE walk(lot_id, seq, t, target_price, price) AS (
    SELECT DISTINCT lot_id, 0::BIGINT, NULL::TIMESTAMP, NULL::DOUBLE, 10::DOUBLE FROM price_series
    UNION ALL
    SELECT s.lot_id, s.seq, s.t, s.price, greatest(0.98 * w.price, least(1.02 * w.price, s.price))
    FROM walk w JOIN price_series s ON s.lot_id = w.lot_id AND s.seq = w.seq + 1
)
SELECT * EXCLUDE (seq) FROM walk WHERE seq > 0

-- uses: linear_price, demand_price_by_lot
WITH candles AS (
    SELECT lot_id, (ts::DATE + 1)::TIMESTAMP AS t, count(*) AS readings,
        arg_min(price, seq) AS linear_open, max(price) AS linear_high, min(price) AS linear_low,
        arg_max(price, seq) AS linear_close
    FROM linear_price
    WHERE lot_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY lot_id, t
)
SELECT candles.*, price AS demand_price FROM candles LEFT JOIN demand_price_by_lot USING (lot_id, t)

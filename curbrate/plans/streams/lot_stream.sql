-- The complete readings of lots, with the watermark that judges them after a wait of 24 hours, and
-- the one that the whole stream reaches.
-- uses: complete_readings
SELECT *, max(ts) OVER () - INTERVAL 24 HOUR AS last_watermark,
    max(ts) OVER (ORDER BY batch_no RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) - INTERVAL 24 HOUR
        AS watermark
FROM complete_readings
WHERE lot_id IS NOT NULL

-- uses: lot_stream
SELECT row_number() OVER (ORDER BY batch_no) AS seq, count(*) AS readings, watermark,
    count(DISTINCT (lot_id, t)) FILTER (t <= watermark) AS dropped_lot_days
FROM lot_stream
GROUP BY batch_no, watermark

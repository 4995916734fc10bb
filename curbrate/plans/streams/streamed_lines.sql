-- The accepted feed lines with the end t of their day and the greatest time of earlier deliveries.
-- uses: schema_conform
SELECT c.*, batch_no, (ts::DATE + 1)::TIMESTAMP AS t,
    max(ts) OVER (ORDER BY batch_no RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS stream_time
FROM schema_conform c JOIN feature_lines USING (line_id)
WHERE reason IS NULL

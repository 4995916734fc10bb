-- uses: streamed_lines, stream_demand_price
WITH deliveries AS (
    SELECT f.batch_no, count(*) AS all_lines, count(*) - count(s.ts) AS rejected_lines,
        count(*) FILTER (s.t <= s.stream_time) AS late_lines,
        count(s.ts) - late_lines AS counted_lines,
        max(max(s.ts)) OVER (ORDER BY f.batch_no) AS stream_time
    FROM feature_lines f LEFT JOIN streamed_lines s USING (line_id)
    GROUP BY f.batch_no
), published AS (
    SELECT (SELECT min(batch_no) FROM deliveries WHERE stream_time >= p.t) AS batch_no,
        queue_count, price
    FROM stream_demand_price p
), entries AS (
    SELECT deliveries.*, count(price) AS published_days,
        coalesce(sum(queue_count), 0)::BIGINT AS published_lines, avg(price) AS mean_price
    FROM deliveries LEFT JOIN published USING (batch_no)
    GROUP BY ALL
)
SELECT *, sum(counted_lines - published_lines) OVER (ORDER BY batch_no)::BIGINT AS open_lines
FROM entries

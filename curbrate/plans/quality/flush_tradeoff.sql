-- uses: timed_feed as feature_lines, schema_conform
WITH arrivals AS (
    SELECT received_at, (ts::DATE + 1)::TIMESTAMP AS t
    FROM schema_conform JOIN timed_lines USING (line_id)
), silences AS (
    SELECT received_at + INTERVAL 30 MINUTE AS idle_from,
        lead(received_at, 1, 'infinity'::TIMESTAMP) OVER (ORDER BY received_at) AS idle_until
    FROM arrivals
    QUALIFY idle_from < idle_until
), days AS (
    SELECT t, greatest(t, min(received_at)) AS due,
        (SELECT min(received_at) FROM arrivals later WHERE later.t > own.t) AS closed_at
    FROM arrivals own WHERE t IS NOT NULL GROUP BY t
), closings AS (
    SELECT t, closed_at, min(greatest(due, idle_from)) AS idle_at,
        if(idle_at >= closed_at, NULL, idle_at) AS flushed_at
    FROM days JOIN silences ON idle_until > due
    GROUP BY t, closed_at
)
SELECT t, closed_at, flushed_at, count(*) AS lines,
    count(*) FILTER (received_at > closed_at) AS late_lines,
    count(*) FILTER (received_at > flushed_at AND (received_at > closed_at) IS NOT TRUE)
        AS flushed_out
FROM arrivals JOIN closings USING (t)
GROUP BY t, closed_at, flushed_at

-- The lines that have an arrival time, in the layout of the feed.
SELECT line_id, line_text FROM timed_lines

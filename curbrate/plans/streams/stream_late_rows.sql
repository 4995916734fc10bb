-- uses: streamed_lines
SELECT line_id, batch_no, ts, t, stream_time FROM streamed_lines WHERE t <= stream_time

-- uses: timed_startups, tunes
SELECT file_path, line_no, s.receiver_id, started_at, total_startup_time,
       event_id, event_time, latency
FROM timed_startups s
LEFT JOIN (SELECT * FROM tunes WHERE receiver_id <> '') t
    ON s.receiver_id = t.receiver_id
    AND event_time BETWEEN started_at - INTERVAL 30 SECOND AND started_at + INTERVAL 30 SECOND
QUALIFY row_number() OVER (
    PARTITION BY file_path, line_no
    ORDER BY abs(epoch_us(event_time) - epoch_us(started_at)), event_time,
             event_id NULLS LAST, latency NULLS LAST
) = 1

-- uses: tunes, timed_startups
SELECT receiver_id, event_id, event_time, tune_status, latency, file_path, line_no, started_at,
       total_startup_time, tune_success
FROM tunes JOIN timed_startups USING (receiver_id)
WHERE receiver_id <> ''
  AND started_at BETWEEN event_time - INTERVAL 5 SECOND AND event_time + INTERVAL 5 SECOND

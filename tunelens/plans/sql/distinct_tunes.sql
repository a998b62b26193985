-- uses: tunes
SELECT DISTINCT * EXCLUDE (landing_day, event_id, event_time, landed_at) FROM tunes

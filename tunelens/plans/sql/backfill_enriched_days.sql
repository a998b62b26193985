-- uses: tunes, load_profiles
SELECT DISTINCT t.* EXCLUDE (event_id, event_time, landed_at), p.* EXCLUDE (receiver_id)
FROM tunes t JOIN load_profiles p ON t.receiver_id = p.receiver_id

-- uses: enrich_tunes, load_telemetry
SELECT e.*, t.* RENAME (receiver_id AS telemetry_receiver_id)
FROM enrich_tunes e JOIN load_telemetry t ON e.receiver_id = t.receiver_id

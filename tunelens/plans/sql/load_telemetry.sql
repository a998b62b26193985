-- uses: stream_load_telemetry
SELECT * EXCLUDE (file_path, line_no) FROM stream_load_telemetry

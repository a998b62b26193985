-- uses: stream_load_telemetry
SELECT *,
       CASE WHEN strftime(try_cast(start_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = start_time
            THEN try_cast(start_time AS TIMESTAMP) END AS started_at
FROM stream_load_telemetry

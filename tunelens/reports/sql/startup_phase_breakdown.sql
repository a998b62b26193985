-- uses: load_telemetry
WITH timed AS (
    SELECT stb_type,
           [load_bucket_time, prepare_to_play_bucket_time, play_bucket_time, drm_ready_bucket_time,
            decoder_streaming_bucket_time, notify_playing_bucket_time] AS times
    FROM load_telemetry WHERE tune_success = 1
), phases AS (
    SELECT stb_type, times, unnest(times) AS time, unnest(range(1, 7)) AS position,
           unnest(['load', 'prepare_to_play', 'play', 'drm_ready', 'decoder_streaming',
                   'notify_playing']) AS phase
    FROM timed WHERE list_min(times) >= 0
)
SELECT stb_type, phase, count(*) AS n_startups, avg(time) AS mean_time, max(time) AS max_time,
       sum(time) / nullif(sum(list_sum(times)), 0) AS time_share,
       count(*) FILTER (list_position(times, list_max(times)) = position) AS n_slowest
FROM phases GROUP BY ALL

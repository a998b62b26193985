-- uses: tunes
SELECT hostname, time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start, count(*) AS n_tunes,
       count(*) FILTER (tune_status = 'FAILURE') AS n_failures,
       avg(latency) FILTER (latency >= 0) AS mean_latency,
       max(latency) FILTER (latency >= 0) AS max_latency
FROM tunes
WHERE event_time BETWEEN landed_at - INTERVAL 2 HOUR AND landed_at + INTERVAL 2 HOUR
GROUP BY ALL

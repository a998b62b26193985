-- uses: tunes, load_telemetry, load_exclusions
WITH counted AS (
    SELECT *, count(device_type) OVER (PARTITION BY receiver_id, device_type) AS n_type,
           count(firmware_version) OVER (PARTITION BY receiver_id, firmware_version) AS n_firmware
    FROM tunes WHERE receiver_id <> ''
), tuning AS (
    SELECT receiver_id, first(device_type ORDER BY n_type DESC, device_type) AS device_type,
           first(firmware_version ORDER BY n_firmware DESC, firmware_version) AS firmware_version,
           count(*) AS n_tunes,
           count(*) FILTER (tune_status = 'FAILURE') / count(*) AS failure_share,
           avg(latency) FILTER (latency >= 0) AS mean_latency, count(DISTINCT raw_url) AS n_urls,
           avg((event_time::TIME < TIME '06:00')::INT) AS night_share
    FROM counted GROUP BY receiver_id
), starting AS (
    SELECT receiver_id, count(*) AS n,
           avg(total_startup_time) FILTER (total_startup_time >= 0) AS mean_startup_time,
           avg(total_network_time) FILTER (total_network_time >= 0) AS mean_network_time,
           avg((tune_success = 1)::INT) AS startup_success_share
    FROM load_telemetry GROUP BY receiver_id
)
SELECT tuning.*, coalesce(n, 0) AS n_startups, mean_startup_time, mean_network_time,
       startup_success_share, receiver_id IN (SELECT receiver_id FROM load_exclusions) AS listed
FROM tuning LEFT JOIN starting USING (receiver_id)

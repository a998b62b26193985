-- uses: tunes
SELECT landing_day, partner, device_type, firmware_version, count(*) AS n_tunes,
       count(DISTINCT nullif(receiver_id, '')) AS n_receivers,
       count(*) FILTER (tune_status = 'FAILURE') AS n_failures,
       n_failures / n_tunes AS failure_rate, avg(latency) FILTER (latency >= 0) AS mean_latency
FROM tunes
GROUP BY landing_day, partner, device_type, firmware_version

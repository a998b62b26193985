-- uses: tunes, load_exclusions
SELECT device_type, listed, count(*) AS n_tunes,
       count(DISTINCT nullif(receiver_id, '')) AS n_receivers,
       count(*) / sum(count(*)) OVER (PARTITION BY device_type) AS tune_share,
       count(*) FILTER (tune_status = 'FAILURE') / count(*) AS failure_rate,
       avg(latency) FILTER (latency >= 0) AS mean_latency,
       stddev_samp(latency) FILTER (latency >= 0) AS sd_latency
FROM (SELECT *,
             (nullif(receiver_id, '') IN (FROM load_exclusions)) IS TRUE AS listed
      FROM tunes)
GROUP BY device_type, listed

-- uses: load_telemetry, load_profiles
SELECT state, dwell_type, demo_fiber, count(*) AS n_startups,
       count(DISTINCT receiver_id) AS n_receivers, avg((tune_success = 1)::INT) AS success_rate,
       avg(total_startup_time) FILTER (total_startup_time >= 0) AS mean_startup_time,
       avg(total_network_time) FILTER (total_network_time >= 0) AS mean_network_time
FROM load_telemetry
JOIN (SELECT DISTINCT receiver_id, state, dwell_type, demo_fiber FROM load_profiles)
    USING (receiver_id)
WHERE receiver_id <> ''
GROUP BY ALL

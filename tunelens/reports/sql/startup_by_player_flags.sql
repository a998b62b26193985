-- uses: load_telemetry
SELECT is_live_flag, needed_license_flag, did_abr_switch_flag, is_fog_enabled,
       count(*) AS n_startups, avg((tune_success = 1)::INT) AS success_rate,
       avg(total_startup_time) FILTER (total_startup_time >= 0) AS mean_startup_time,
       avg(total_network_time) FILTER (total_network_time >= 0) AS mean_network_time
FROM load_telemetry
GROUP BY CUBE (is_live_flag, needed_license_flag, did_abr_switch_flag, is_fog_enabled)
HAVING count(*) > 0

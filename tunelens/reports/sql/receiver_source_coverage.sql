-- uses: tunes, load_account_devices, load_profiles, load_exclusions, load_telemetry
WITH ids AS (
    SELECT receiver_id AS id FROM flat_events
    UNION SELECT receiver_id FROM load_account_devices
    UNION SELECT receiver_id FROM load_profiles
    UNION SELECT receiver_id FROM load_exclusions
    UNION SELECT receiver_id FROM load_telemetry
), known AS (
    SELECT EXISTS (FROM flat_events WHERE receiver_id = id) AS in_events,
           EXISTS (FROM load_account_devices WHERE receiver_id = id) AS in_devices,
           EXISTS (FROM load_profiles WHERE receiver_id = id) AS in_profiles,
           EXISTS (FROM load_exclusions WHERE receiver_id = id) AS in_exclusions,
           EXISTS (FROM load_telemetry WHERE receiver_id = id) AS in_telemetry,
           (SELECT count(*) FROM tunes WHERE receiver_id = id) AS its_tunes,
           (SELECT count(*) FROM load_telemetry WHERE receiver_id = id) AS its_startups
    FROM ids WHERE id <> ''
)
SELECT in_events, in_devices, in_profiles, in_exclusions, in_telemetry, count(*) AS n_receivers,
       sum(its_tunes)::BIGINT AS n_linear_tunes, sum(its_startups)::BIGINT AS n_startups
FROM known GROUP BY ALL

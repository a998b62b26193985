-- uses: tunes, export_accounts, load_account_devices, load_profiles, load_exclusions
-- uses: load_telemetry, enrich_tunes
WITH keys AS (
    SELECT 'tune_events' AS source, receiver_id AS key FROM flat_events
    UNION ALL SELECT 'linear_tunes', receiver_id FROM tunes
    UNION ALL SELECT 'accounts', account_number FROM export_accounts
    UNION ALL SELECT 'account_devices', receiver_id FROM load_account_devices
    UNION ALL SELECT 'profiles', receiver_id FROM load_profiles
    UNION ALL SELECT 'exclusions', receiver_id FROM load_exclusions
    UNION ALL SELECT 'telemetry', receiver_id FROM load_telemetry
    UNION ALL SELECT 'enriched', receiver_id FROM enrich_tunes
)
SELECT dataset, count(source) AS n_rows, count(DISTINCT nullif(key, '')) AS n_keys,
       count(source) - count(nullif(key, '')) AS n_keyless
FROM unnest(['tune_events', 'linear_tunes', 'accounts', 'account_devices', 'profiles',
             'exclusions', 'telemetry', 'enriched']) AS datasets(dataset)
LEFT JOIN keys ON dataset = source
GROUP BY dataset

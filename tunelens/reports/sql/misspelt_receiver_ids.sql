-- uses: flat_events, load_account_devices, load_profiles, load_exclusions, load_telemetry
WITH mentions AS (
    SELECT 'account_devices' AS dataset, receiver_id FROM load_account_devices
    UNION ALL SELECT 'profiles', receiver_id FROM load_profiles
    UNION ALL SELECT 'exclusions', receiver_id FROM load_exclusions
    UNION ALL SELECT 'telemetry', receiver_id FROM load_telemetry
    UNION ALL SELECT 'events', receiver_id FROM flat_events
), spellings AS (
    SELECT dataset, receiver_id, count(*) AS n,
           upper(regexp_replace(receiver_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS plain_id
    FROM mentions GROUP BY dataset, receiver_id
), seen AS (
    SELECT * FROM spellings WHERE dataset = 'events' AND plain_id <> ''
)
SELECT s.dataset, s.receiver_id, s.n AS n_records, seen.receiver_id AS seen_as, seen.n AS n_events
FROM spellings s JOIN seen USING (plain_id)
WHERE s.receiver_id NOT IN (SELECT receiver_id FROM seen)
QUALIFY row_number() OVER (
    PARTITION BY s.dataset, s.receiver_id ORDER BY seen.n DESC, seen.receiver_id
) = 1

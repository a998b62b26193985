-- uses: flat_events, tunes, load_telemetry
WITH sightings AS (
    SELECT mac_address, receiver_id FROM flat_events
    UNION ALL
    SELECT mac, receiver_id FROM load_telemetry
), owners AS (
    SELECT mac_address, receiver_id AS owner
    FROM sightings
    WHERE receiver_id <> '' AND mac_address NOT IN ('', '00:00:00:00:00:00')
    GROUP BY mac_address, receiver_id
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY mac_address)
)
SELECT tunes.* EXCLUDE (landing_day)
           REPLACE (coalesce(nullif(receiver_id, ''), owner) AS receiver_id),
       CASE WHEN tunes.receiver_id <> '' THEN 'reported'
            WHEN owner IS NOT NULL THEN 'recovered'
            ELSE 'unknown' END AS id_source
FROM tunes LEFT JOIN owners USING (mac_address)

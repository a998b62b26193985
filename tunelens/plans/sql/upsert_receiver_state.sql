-- uses: flat_events
SELECT receiver_id, min(event_time) OVER receiver AS first_seen, event_time AS last_seen,
       count(*) OVER receiver AS n_rows, device_type, firmware_version, mac_address, ip_address
FROM flat_events
WHERE receiver_id <> '' AND event_time IS NOT NULL
WINDOW receiver AS (PARTITION BY receiver_id)
QUALIFY row_number() OVER (
    PARTITION BY receiver_id
    ORDER BY event_time DESC, event_id DESC NULLS LAST, device_type DESC NULLS LAST,
             firmware_version DESC NULLS LAST, mac_address DESC NULLS LAST,
             ip_address DESC NULLS LAST
) = 1

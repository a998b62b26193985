-- uses: enrich_tunes
WITH trimmed AS (
    SELECT receiver_id, latency, courtesy_ind, total_payment, number_of_adults_unit, demo_fiber,
           nullif(regexp_replace(
               COLUMNS(['test_flag', 'device_type', 'company_name', 'tune_status', 'status_message',
                        'state', 'city', 'ethnic_roll_up', 'dwell_type']),
               '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')
    FROM enrich_tunes
)
SELECT receiver_id, test_flag::DOUBLE AS label, device_type, company_name, tune_status,
       status_message, latency, state, city, courtesy_ind, ethnic_roll_up, total_payment,
       dwell_type, number_of_adults_unit, demo_fiber
FROM trimmed
WHERE latency IS NOT NULL AND test_flag IN ('0', '1')

-- uses: flat_events
WITH islands AS (
    SELECT *, dense_rank() OVER (PARTITION BY receiver_id ORDER BY event_time, firmware_version)
              - dense_rank() OVER (PARTITION BY receiver_id, firmware_version ORDER BY event_time)
              AS island
    FROM flat_events
    WHERE receiver_id <> '' AND event_time IS NOT NULL AND firmware_version IS NOT NULL
), periods AS (
    SELECT receiver_id, firmware_version, min(event_time) AS valid_from, count(*) AS n_tunes,
           count(*) FILTER (tune_status = 'FAILURE') AS n_failures
    FROM islands GROUP BY receiver_id, firmware_version, island
)
SELECT receiver_id, (row_number() OVER history)::INT AS period_no, firmware_version,
       lag(firmware_version) OVER history AS previous_version, valid_from,
       lead(valid_from) OVER history AS valid_to, n_tunes, n_failures
FROM periods
WINDOW history AS (PARTITION BY receiver_id ORDER BY valid_from, firmware_version)

-- uses: flat_events
WITH firsts AS (
    SELECT * EXCLUDE (landing_day, landed_at), min(landing_day) AS first_day
    FROM flat_events GROUP BY ALL
), days AS (
    SELECT landing_day, count(*) AS n_rows,
           count(*) FILTER (event_time IS NULL) AS n_undated,
           count(*) FILTER (event_time > landed_at) AS n_ahead,
           count(*) FILTER (landed_at > event_time + INTERVAL 1 HOUR) AS n_late,
           count(*) FILTER (event_time::DATE <> landing_day) AS n_other_day
    FROM flat_events GROUP BY landing_day
)
SELECT landing_day, n_rows, coalesce(n, 0) AS n_new, n_rows - n_new AS n_redelivered,
       n_undated, n_ahead, n_late, n_other_day
FROM days
LEFT JOIN (SELECT first_day, count(*) AS n FROM firsts GROUP BY ALL) ON landing_day = first_day

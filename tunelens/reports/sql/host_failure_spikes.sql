-- uses: tunes
WITH hours AS (
    SELECT hostname, date_trunc('hour', event_time) AS hour_start, count(*) AS n_tunes,
           count(*) FILTER (tune_status = 'FAILURE') AS n_failures
    FROM tunes WHERE hostname IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
), based AS (
    SELECT h.*, coalesce(sum(b.n_tunes), 0)::BIGINT AS base_tunes,
           coalesce(sum(b.n_failures), 0)::BIGINT AS base_failures
    FROM hours h
    LEFT JOIN hours b ON h.hostname = b.hostname
        AND b.hour_start >= h.hour_start - INTERVAL 24 HOUR AND b.hour_start < h.hour_start
    GROUP BY ALL
)
SELECT *, n_failures >= 3 AND base_tunes > 0
          AND n_failures * base_tunes > 3 * base_failures * n_tunes AS is_spike
FROM based

-- uses: tunes
WITH counts AS (
    SELECT landing_day AS day, feature, level, count(*) AS n
    FROM tunes
    UNPIVOT INCLUDE NULLS (level FOR feature IN (
        device_type, tune_status, status_message, firmware_version))
    GROUP BY ALL
), sides AS (
    SELECT landing_day, feature, level, sum(if(day = landing_day, n, 0)) AS today,
           sum(if(day < landing_day, n, 0)) AS base
    FROM (SELECT DISTINCT landing_day FROM tunes) JOIN counts ON day <= landing_day
    WHERE landing_day > (SELECT min(landing_day) FROM tunes)
    GROUP BY ALL
), gaps AS (
    SELECT *, abs(today / sum(today) OVER whole - base / sum(base) OVER whole) AS gap
    FROM sides WINDOW whole AS (PARTITION BY landing_day, feature)
)
SELECT landing_day, feature, sum(today)::BIGINT AS n_tunes,
       sum(if(base = 0, today, 0))::BIGINT AS n_unseen, sum(gap) / 2 AS drift
FROM gaps GROUP BY ALL

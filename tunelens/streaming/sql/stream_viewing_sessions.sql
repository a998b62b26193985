-- uses: tunes
WITH marked AS (
    SELECT *, (event_time > lag(event_time) OVER (PARTITION BY receiver_id ORDER BY event_time)
                            + INTERVAL 30 MINUTE) IS TRUE AS after_gap
    FROM tunes
    WHERE receiver_id <> ''
      AND event_time BETWEEN landed_at - INTERVAL 2 HOUR AND landed_at + INTERVAL 2 HOUR
), numbered AS (
    SELECT *, sum(after_gap::INT) OVER (PARTITION BY receiver_id ORDER BY event_time) AS session_no
    FROM marked
)
SELECT receiver_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS n_tunes, count(*) FILTER (tune_status = 'FAILURE') AS n_failures
FROM numbered
GROUP BY receiver_id, session_no

-- uses: stream_unique_tunes
WITH attempts AS (
    SELECT *, (tune_status = 'FAILURE') IS TRUE AS failed
    FROM stream_unique_tunes WHERE receiver_id <> '' AND event_time IS NOT NULL
), ordered AS (
    SELECT receiver_id, event_time, failed, row_number() OVER so_far AS position,
           sum((NOT failed)::INT) OVER so_far AS breaks, lead(event_time) OVER so_far AS next_time
    FROM attempts
    WINDOW so_far AS (PARTITION BY receiver_id ORDER BY event_time, event_id NULLS LAST, failed DESC
                      ROWS UNBOUNDED PRECEDING)
)
SELECT receiver_id, row_number() OVER (PARTITION BY receiver_id ORDER BY breaks)::INT AS streak_no,
       min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS n_failures,
       last(next_time ORDER BY position) AS ended_at
FROM ordered
WHERE failed
GROUP BY receiver_id, breaks
HAVING count(*) >= 3

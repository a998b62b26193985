-- uses: model_frame, receiver_split
WITH cells AS (
    SELECT split, feature, level
    FROM (SELECT * FROM model_frame JOIN receiver_split USING (receiver_id))
    UNPIVOT INCLUDE NULLS (level FOR feature IN (
        device_type, tune_status, status_message, state, city, ethnic_roll_up, dwell_type))
), levels AS (
    SELECT feature, level, count(*) AS n FROM cells
    WHERE split = 'train' AND level IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT unnest(['device_type', 'tune_status', 'status_message', 'state', 'city',
                   'ethnic_roll_up', 'dwell_type']), NULL, 0
), indexed AS (
    SELECT feature, level,
           (row_number() OVER (PARTITION BY feature ORDER BY n DESC, level) - 1)::INT AS level_index
    FROM levels
), encoded AS (
    SELECT split, c.feature, l.level
    FROM cells c LEFT JOIN levels l ON c.feature = l.feature AND c.level = l.level
)
SELECT i.feature, level_index, i.level, count(*) FILTER (split = 'train') AS n_train,
       count(*) FILTER (split = 'test') AS n_test
FROM indexed i LEFT JOIN encoded e ON i.feature = e.feature AND i.level IS NOT DISTINCT FROM e.level
GROUP BY ALL

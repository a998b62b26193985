-- uses: tunes, load_profiles
WITH places AS (
    SELECT 'city' AS grain, state, city, receiver_id FROM load_profiles
    UNION SELECT 'state', state, NULL, receiver_id FROM load_profiles
    UNION SELECT 'all', NULL, NULL, receiver_id FROM load_profiles
    UNION SELECT 'all', NULL, NULL, NULL
)
SELECT grain, state, city, count(t.receiver_id) AS n_tunes,
       count(DISTINCT t.receiver_id) AS n_receivers,
       count(*) FILTER (tune_status = 'FAILURE') AS n_failures,
       n_failures / nullif(n_tunes, 0) AS failure_rate,
       avg(latency) FILTER (latency >= 0) AS mean_latency
FROM places p LEFT JOIN tunes t ON p.receiver_id = t.receiver_id
GROUP BY grain, state, city
HAVING n_tunes > 0 OR grain = 'all'

-- uses: neighbours, load_exclusions
WITH RECURSIVE receivers AS (
    SELECT DISTINCT receiver_id FROM load_account_devices WHERE receiver_id <> ''
), reached(receiver_id, hops, nearest_listed) USING KEY (receiver_id) AS (
    SELECT receiver_id, 0, receiver_id FROM receivers WHERE receiver_id IN (FROM load_exclusions)
    UNION ALL
    SELECT there, min(hops) + 1, min(nearest_listed)
    FROM reached JOIN neighbours ON receiver_id = here
    WHERE there NOT IN (SELECT receiver_id FROM recurring.reached)
    GROUP BY there
)
SELECT * FROM receivers LEFT JOIN reached USING (receiver_id)

-- uses: load_profiles, build_profiles
WITH old_flags AS (
    SELECT receiver_id, list_sort(list(DISTINCT test_flag)) AS old FROM load_profiles GROUP BY ALL
), new_flags AS (
    SELECT receiver_id, list_sort(list(DISTINCT test_flag)) AS new FROM build_profiles GROUP BY ALL
)
SELECT p.*, if(old IS NULL, 'inserted', 'replaced') AS action, (old <> new) IS TRUE AS relabelled
FROM build_profiles p JOIN new_flags USING (receiver_id) LEFT JOIN old_flags USING (receiver_id)
UNION
SELECT *, 'kept', false
FROM load_profiles
WHERE receiver_id NOT IN (SELECT receiver_id FROM new_flags)

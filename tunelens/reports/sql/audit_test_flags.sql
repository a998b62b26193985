-- uses: load_profiles, load_exclusions, load_telemetry
WITH labels AS (
    SELECT receiver_id,
           CASE WHEN bool_or(test_flag = '1') THEN true
                WHEN bool_or(test_flag = '0') THEN false END AS by_profile,
           receiver_id IN (SELECT receiver_id FROM load_exclusions) AS by_list
    FROM load_profiles WHERE receiver_id <> '' GROUP BY receiver_id
), claims AS (
    SELECT receiver_id,
           CASE WHEN bool_or(lower(is_test_device) = 'true') THEN true
                WHEN bool_or(lower(is_test_device) = 'false') THEN false END AS by_telemetry
    FROM load_telemetry GROUP BY receiver_id
)
SELECT *, list_unique([by_profile, by_list, by_telemetry]) = 1 AS agrees
FROM labels LEFT JOIN claims USING (receiver_id)

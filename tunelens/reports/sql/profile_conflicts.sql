-- uses: load_profiles
SELECT receiver_id, count(*) AS n_records, count(DISTINCT p) AS n_versions,
       count(DISTINCT account_number) AS n_accounts,
       concat_ws(',',
           if(count(DISTINCT account_number) > 1, 'account_number', NULL),
           if(count(DISTINCT zip) > 1, 'zip', NULL),
           if(count(DISTINCT zip4) > 1, 'zip4', NULL),
           if(count(DISTINCT state) > 1, 'state', NULL),
           if(count(DISTINCT city) > 1, 'city', NULL),
           if(count(DISTINCT courtesy_ind) > 1, 'courtesy_ind', NULL),
           if(count(DISTINCT account_status) > 1, 'account_status', NULL),
           if(count(DISTINCT ethnic_roll_up) > 1, 'ethnic_roll_up', NULL),
           if(count(DISTINCT total_payment) > 1, 'total_payment', NULL),
           if(count(DISTINCT customer_connect_date) > 1, 'customer_connect_date', NULL),
           if(count(DISTINCT latitude) > 1, 'latitude', NULL),
           if(count(DISTINCT longitude) > 1, 'longitude', NULL),
           if(count(DISTINCT x1_platform) > 1, 'x1_platform', NULL),
           if(count(DISTINCT dwell_type) > 1, 'dwell_type', NULL),
           if(count(DISTINCT number_of_adults_unit) > 1, 'number_of_adults_unit', NULL),
           if(count(DISTINCT demo_fiber) > 1, 'demo_fiber', NULL),
           if(count(DISTINCT test_flag) > 1, 'test_flag', NULL)
       ) AS differing_fields,
       bool_or(test_flag = '0') AND bool_or(test_flag = '1') AS label_conflict
FROM load_profiles p
GROUP BY receiver_id
HAVING n_versions > 1

-- uses: classified_lines
SELECT fields[1] AS account_number, fields[2] AS receiver_id, numbers[3]::INT AS zip,
       numbers[4]::INT AS zip4, fields[5] AS state, fields[6] AS city,
       numbers[7]::INT AS courtesy_ind, fields[8] AS account_status, fields[9] AS ethnic_roll_up,
       numbers[10] AS total_payment, fields[11] AS customer_connect_date, numbers[12] AS latitude,
       numbers[13] AS longitude, fields[14] AS x1_platform, fields[15] AS dwell_type,
       numbers[16]::INT AS number_of_adults_unit, numbers[17]::INT AS demo_fiber,
       fields[18] AS test_flag
FROM classified_lines
WHERE source = 'profile_lines' AND kind = 'record'

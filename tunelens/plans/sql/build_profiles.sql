-- uses: flat_events, load_account_devices, load_exclusions
SELECT h.account_number, d.receiver_id, h.* EXCLUDE (account_number),
       if(d.receiver_id IN (SELECT receiver_id FROM load_exclusions), '1', '0') AS test_flag
FROM households h JOIN load_account_devices d ON h.account_number = d.account_number
WHERE d.receiver_id IN (SELECT receiver_id FROM flat_events WHERE landing_day = DATE '2017-11-28')

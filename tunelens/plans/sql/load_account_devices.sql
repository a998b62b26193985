-- uses: classified_lines
SELECT fields[1] AS account_number, fields[2] AS service_account_id,
       fields[3] AS physical_device_id, fields[4] AS receiver_id
FROM classified_lines
WHERE source = 'account_device_lines' AND kind = 'record'

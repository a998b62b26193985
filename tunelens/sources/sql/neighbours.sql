-- uses: load_account_devices
WITH records AS (SELECT * FROM load_account_devices WHERE receiver_id <> '')
SELECT a.receiver_id AS here, b.receiver_id AS there
FROM records a JOIN records b USING (account_number) WHERE account_number <> ''
UNION
SELECT a.receiver_id, b.receiver_id
FROM records a JOIN records b USING (physical_device_id) WHERE physical_device_id <> ''

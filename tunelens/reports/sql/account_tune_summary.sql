-- uses: tunes, export_accounts, load_account_devices, load_exclusions
WITH accounts AS (
    SELECT account_number, min(nullif(partner, '')) AS partner
    FROM export_accounts WHERE account_number <> '' GROUP BY account_number
), boxes AS (
    SELECT DISTINCT account_number, receiver_id,
           receiver_id IN (SELECT receiver_id FROM load_exclusions) AS listed
    FROM load_account_devices WHERE receiver_id <> ''
)
SELECT account_number, a.partner, count(DISTINCT b.receiver_id) AS n_receivers,
       count(DISTINCT b.receiver_id) FILTER (listed) AS n_listed, count(t.receiver_id) AS n_tunes,
       count(*) FILTER (tune_status = 'FAILURE') AS n_failures, max(event_time) AS last_tune_time
FROM accounts a
LEFT JOIN boxes b USING (account_number)
LEFT JOIN tunes t ON b.receiver_id = t.receiver_id
GROUP BY account_number, a.partner

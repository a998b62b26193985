-- uses: neighbours
WITH RECURSIVE records AS (
    SELECT * FROM load_account_devices WHERE receiver_id <> ''
), reached(receiver_id, other) AS (
    SELECT receiver_id, receiver_id FROM records
    UNION
    SELECT receiver_id, there FROM reached JOIN neighbours ON other = here
), members AS (
    SELECT receiver_id, min(other) AS group_id, count(*) AS n_receivers FROM reached GROUP BY ALL
)
SELECT members.*, n_accounts
FROM members
JOIN (SELECT group_id, count(DISTINCT nullif(account_number, '')) AS n_accounts
      FROM members JOIN records USING (receiver_id) GROUP BY ALL) USING (group_id)

-- uses: tunes, load_exclusions
SELECT * EXCLUDE (landed_at)
FROM tunes
WHERE coalesce(receiver_id, '') = '' OR receiver_id NOT IN (SELECT receiver_id FROM load_exclusions)

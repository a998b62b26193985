-- uses: classified_lines
SELECT fields[1] AS receiver_id
FROM classified_lines
WHERE source = 'exclusion_lines' AND kind = 'record'

-- uses: classified_lines
SELECT fields[1] AS account_number, fields[2] AS first_name, fields[3] AS last_name,
       fields[4] AS partner
FROM classified_lines
WHERE source = 'account_lines' AND kind = 'record'

-- uses: classified_lines
SELECT source, file_path, count(*) AS n_lines,
       count(*) FILTER (kind = 'header') AS n_header,
       count(*) FILTER (kind = 'short') AS n_short,
       count(*) FILTER (kind IN ('incomplete', 'bad_number')) AS n_malformed,
       count(*) FILTER (kind = 'record') AS n_records,
       count(*) FILTER (kind = 'record' AND occurrence > 1) AS n_repeats,
       n_malformed = 0 AS passes_strict
FROM (SELECT source, file_path, kind,
             row_number() OVER (PARTITION BY source, line ORDER BY file_path, line_no) AS occurrence
      FROM classified_lines)
GROUP BY source, file_path

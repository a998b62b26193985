-- uses: classified_lines
SELECT source, file_path, line_no, line, len(fields)::INT AS n_fields, kind AS reason,
       bad_field, bad_value
FROM classified_lines
WHERE kind NOT IN ('header', 'record')

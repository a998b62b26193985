WITH landed AS (
    SELECT landed_at::DATE AS run_day, count(*) AS n, count(DISTINCT hour(landed_at)) AS hours
    FROM tune_events GROUP BY 1
), delivered AS (
    SELECT try_cast(replace(left(file_path, 10), '/', '-') AS DATE) AS run_day,
           count(DISTINCT file_path) AS files
    FROM telemetry_lines WHERE regexp_matches(file_path, '^\d{4}/\d\d/\d\d/') GROUP BY 1
), month AS (
    SELECT DATE '2017-11-01' + n::INT AS run_day FROM range(30) AS numbers(n)
), days AS (
    SELECT run_day, coalesce(n, 0) AS n_events, (24 - coalesce(hours, 0))::INT AS n_empty_hours,
           coalesce(files, 0) AS n_telemetry_files,
           concat_ws(',',
               if(EXISTS (FROM account_device_lines), NULL, 'account_device_lines'),
               if(EXISTS (FROM account_lines), NULL, 'account_lines'),
               if(EXISTS (FROM exclusion_lines), NULL, 'exclusion_lines'),
               if(EXISTS (FROM profile_lines), NULL, 'profile_lines'),
               if(files > 0, NULL, 'telemetry_lines'),
               if(n > 0, NULL, 'tune_events')) AS missing_inputs
    FROM month FULL JOIN landed USING (run_day) FULL JOIN delivered USING (run_day)
    WHERE run_day IS NOT NULL
)
SELECT *, missing_inputs = '' AS ready FROM days

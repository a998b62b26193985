-- Every line of the five extracts with its fields and its kind.
WITH layouts(source, separator, has_header, guard, width) AS (
    VALUES ('account_lines', '|', false, 0, 4),
           ('account_device_lines', '|', true, 4, 4),
           ('profile_lines', ',', true, 16, 18),
           ('exclusion_lines', ',', true, 0, 1),
           ('telemetry_lines', ',', true, 13, 36)
), numbers(source, position, name, type) AS (
    SELECT 'profile_lines', * FROM (
        VALUES (3, 'zip', 'int'), (4, 'zip4', 'int'), (7, 'courtesy_ind', 'int'),
               (10, 'total_payment', 'double'), (12, 'latitude', 'double'),
               (13, 'longitude', 'double'), (16, 'number_of_adults_unit', 'int'),
               (17, 'demo_fiber', 'int'))
    UNION ALL
    SELECT 'telemetry_lines', * FROM (
        VALUES (11, 'total_startup_time', 'double'), (12, 'total_network_time', 'double'),
               (13, 'load_bucket_time', 'double'), (14, 'prepare_to_play_bucket_time', 'double'),
               (15, 'play_bucket_time', 'double'), (16, 'drm_ready_bucket_time', 'double'),
               (17, 'decoder_streaming_bucket_time', 'double'),
               (18, 'notify_playing_bucket_time', 'double'),
               (19, 'main_manifest_request_time', 'double'),
               (20, 'first_profile_manifest_request_time', 'double'),
               (21, 'first_fragment_request_time', 'double'),
               (22, 'license_request_time', 'double'), (23, 'main_manifest_requests', 'int'),
               (24, 'main_manifest_total_time', 'double'), (25, 'profile_manifest_requests', 'int'),
               (26, 'profile_manifest_total_time', 'double'), (27, 'fragment_requests', 'int'),
               (28, 'fragment_total_time', 'double'), (29, 'is_live_flag', 'int'),
               (30, 'needed_license_flag', 'int'), (31, 'did_abr_switch_flag', 'int'),
               (32, 'is_fog_enabled', 'int'), (33, 'is_dd_plus', 'int'), (34, 'is_demuxed', 'int'),
               (35, 'asset_duration', 'int'), (36, 'tune_success', 'int'))
), lines AS (
    SELECT 'account_lines' AS source, * FROM account_lines
    UNION ALL SELECT 'account_device_lines', * FROM account_device_lines
    UNION ALL SELECT 'profile_lines', * FROM profile_lines
    UNION ALL SELECT 'exclusion_lines', * FROM exclusion_lines
    UNION ALL SELECT 'telemetry_lines', * FROM telemetry_lines
), cut AS (
    SELECT *,
           first_value(line) OVER (PARTITION BY source ORDER BY file_path, line_no) AS first_line,
           CASE WHEN line <> '' AND rtrim(line, separator) = '' THEN []
                ELSE string_split(replace(rtrim(line, separator), '"', ''), separator)
           END AS fields
    FROM lines JOIN layouts USING (source)
), bad AS (
    SELECT source, file_path, line_no,
           arg_min(name, position) AS bad_field, arg_min(value, position) AS bad_value
    FROM (SELECT source, file_path, line_no, position, name, type, fields[position] AS value
          FROM cut JOIN numbers USING (source)
          WHERE len(fields) >= width)
    WHERE NOT CASE type
        WHEN 'int' THEN regexp_full_match(value, '[+-]?\d+') AND try_cast(value AS INT) IS NOT NULL
        ELSE value SIMILAR TO '[\x00-\x20]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\x00-\x20]*'
             AND isfinite(try_cast(regexp_replace(value, '[\x00-\x20]', '', 'g') AS DOUBLE)) IS TRUE
        END
    GROUP BY ALL
)
SELECT source, file_path, line_no, line, fields, bad_field, bad_value,
       list_transform(
           fields, lambda f: try_cast(regexp_replace(f, '[\x00-\x20]', '', 'g') AS DOUBLE)
       ) AS numbers,
       CASE WHEN has_header AND line = first_line THEN 'header'
            WHEN len(fields) < guard THEN 'short'
            WHEN len(fields) < width THEN 'incomplete'
            WHEN bad_field IS NOT NULL THEN 'bad_number'
            ELSE 'record' END AS kind
FROM cut LEFT JOIN bad USING (source, file_path, line_no)

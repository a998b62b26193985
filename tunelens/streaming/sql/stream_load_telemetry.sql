-- uses: classified_lines
SELECT file_path, line_no,
       fields[1] AS is_test_device, fields[2] AS start_time, fields[3] AS stb_version,
       fields[4] AS stb_ip, fields[5] AS mac, fields[6] AS partner_id, fields[7] AS make,
       fields[8] AS stb_type, fields[9] AS receiver_id, fields[10] AS content_type_id,
       numbers[11] AS total_startup_time, numbers[12] AS total_network_time,
       numbers[13] AS load_bucket_time, numbers[14] AS prepare_to_play_bucket_time,
       numbers[15] AS play_bucket_time, numbers[16] AS drm_ready_bucket_time,
       numbers[17] AS decoder_streaming_bucket_time, numbers[18] AS notify_playing_bucket_time,
       numbers[19] AS main_manifest_request_time,
       numbers[20] AS first_profile_manifest_request_time,
       numbers[21] AS first_fragment_request_time, numbers[22] AS license_request_time,
       numbers[23]::INT AS main_manifest_requests, numbers[24] AS main_manifest_total_time,
       numbers[25]::INT AS profile_manifest_requests, numbers[26] AS profile_manifest_total_time,
       numbers[27]::INT AS fragment_requests, numbers[28] AS fragment_total_time,
       numbers[29]::INT AS is_live_flag, numbers[30]::INT AS needed_license_flag,
       numbers[31]::INT AS did_abr_switch_flag, numbers[32]::INT AS is_fog_enabled,
       numbers[33]::INT AS is_dd_plus, numbers[34]::INT AS is_demuxed,
       numbers[35]::INT AS asset_duration, numbers[36]::INT AS tune_success
FROM classified_lines
WHERE source = 'telemetry_lines' AND kind = 'record'

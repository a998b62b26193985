SELECT landed_at::DATE AS landing_day, event_id, event_time, landed_at,
       device.receiver_id, device.mac_address, device.device_type, device.partner,
       device.ip_address, device.firmware_version, header.hostname, asset.raw_url,
       asset.company_name, delivery_medium, asset_class, tune_status, status_message, latency
FROM tune_events

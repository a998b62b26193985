SELECT landed_at::DATE AS landing_day, event_id, event_time, landed_at, device.*, header.*, asset.*,
       delivery_medium, asset_class, tune_status, status_message, latency,
       device IS NOT NULL AS has_device, header IS NOT NULL AS has_header,
       asset IS NOT NULL AS has_asset
FROM tune_events

SELECT view_id, device.app_version AS app_version, load_ms / 1000 AS load_seconds,
       device.platform = 'phone' AND load_ms > 1000 AS slow_phone
FROM page_view_log

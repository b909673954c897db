SELECT msg_key, view_id, event_ms, member_id, page_id, query_string, device.platform AS platform,
       len(experiments)::INT AS experiment_count
FROM page_view_log

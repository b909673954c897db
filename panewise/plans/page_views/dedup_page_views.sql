SELECT view_id, log_partition, log_offset, event_ms, member_id, load_ms
FROM page_view_log
QUALIFY row_number() OVER (PARTITION BY view_id ORDER BY log_ms, log_partition, log_offset) = 1

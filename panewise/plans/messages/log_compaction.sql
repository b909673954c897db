SELECT log_partition, msg_key, log_offset, event_ms, msg_value
FROM message_log
WHERE msg_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY log_partition, msg_key ORDER BY log_offset DESC) = 1
    AND msg_value IS NOT NULL

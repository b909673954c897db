SELECT log_partition, log_offset, 'processed ' || msg_value AS marked_value
FROM message_log

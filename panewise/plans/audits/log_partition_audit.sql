WITH positions AS (
    SELECT 'page_view_log' AS log_name, log_partition, log_offset FROM page_view_log
    UNION ALL SELECT 'impression_log', log_partition, log_offset FROM impression_log
    UNION ALL SELECT 'action_log', log_partition, log_offset FROM action_log
    UNION ALL SELECT 'message_log', log_partition, log_offset FROM message_log
)
SELECT log_name, log_partition, count(DISTINCT log_offset) AS records,
       count(*) - records AS redelivered,
       min(log_offset) AS oldest_offset, max(log_offset) AS newest_offset,
       records / avg(records) OVER (PARTITION BY log_name) AS load_ratio
FROM positions
GROUP BY log_name, log_partition

WITH placed AS (
    SELECT 'page_view_log' AS log_name, msg_key AS split_key, log_partition FROM page_view_log
    UNION ALL SELECT 'message_log', msg_key, log_partition FROM message_log
    UNION ALL SELECT 'metric_log', metric_key, log_partition FROM metric_log
), counted AS (
    SELECT *, count(*) AS n FROM placed WHERE split_key IS NOT NULL GROUP BY ALL
)
SELECT log_name, split_key, count(*) AS partitions,
       first(log_partition ORDER BY n DESC, log_partition) AS home_partition,
       sum(n)::BIGINT AS records, records - max(n) AS strays
FROM counted
GROUP BY log_name, split_key
HAVING count(*) > 1

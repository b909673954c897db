WITH sent AS (
    SELECT event_ms, msg_key, msg_value, min(log_ms) AS sent_ms FROM message_log GROUP BY ALL
), copies AS (
    SELECT event_ms, msg_key, msg_value, min(log_ms) AS copied_ms FROM mirror_log GROUP BY ALL
)
SELECT sent_ms - (sent_ms % 60000 + 60000) % 60000 AS minute_ms,
       count(*) AS messages, count(copied_ms) AS copied,
       avg(copied_ms - sent_ms) AS mean_delay_ms, max(copied_ms - sent_ms) AS max_delay_ms
FROM sent s
LEFT JOIN copies c
    ON s.event_ms = c.event_ms
    AND s.msg_key IS NOT DISTINCT FROM c.msg_key
    AND s.msg_value IS NOT DISTINCT FROM c.msg_value
GROUP BY ALL

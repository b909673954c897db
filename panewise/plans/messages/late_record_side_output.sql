WITH judged AS (
    SELECT *, event_ms - (event_ms % 5000 + 5000) % 5000 AS window_start_ms,
           max(least(event_ms, log_ms)) OVER (
               ORDER BY log_ms RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS watermark_ms
    FROM message_log
)
SELECT log_partition, log_offset, msg_key, event_ms, window_start_ms, watermark_ms
FROM judged
WHERE watermark_ms >= window_start_ms + 6000

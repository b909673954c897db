WITH records AS (
    SELECT 'page_view_log' AS log_name, log_partition, log_offset, log_ms, event_ms
    FROM page_view_log
    UNION ALL
    SELECT 'impression_log', log_partition, log_offset, log_ms, event_ms FROM impression_log
    UNION ALL
    SELECT 'action_log', log_partition, log_offset, log_ms, event_ms FROM action_log
), hours AS (
    SELECT log_name, log_partition,
           event_ms - (event_ms % 3600000 + 3600000) % 3600000 AS hour_ms,
           min(log_offset) AS first_offset, max(log_offset) AS last_offset
    FROM records
    WHERE event_ms BETWEEN log_ms - 86400000 AND log_ms + 86400000
    GROUP BY ALL
)
SELECT *, (
    SELECT min(first_offset) FROM hours later
    WHERE later.log_name = h.log_name AND later.log_partition = h.log_partition
      AND later.hour_ms >= h.hour_ms
) AS resume_offset
FROM hours h

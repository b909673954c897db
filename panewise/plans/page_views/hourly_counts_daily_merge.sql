SELECT event_ms - (event_ms % 3600000 + 3600000) % 3600000 AS hour_ms, page_id,
       count(*) AS views,
       count(DISTINCT log_ms - (log_ms % 86400000 + 86400000) % 86400000) AS runs
FROM (SELECT DISTINCT log_partition, log_offset, log_ms, event_ms, page_id FROM page_view_log)
GROUP BY ALL

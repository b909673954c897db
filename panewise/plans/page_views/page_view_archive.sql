SELECT CASE WHEN event_ms BETWEEN log_ms - 86400000 AND log_ms + 86400000
            THEN strftime(epoch_ms(event_ms), '%Y-%m-%d') ELSE 'quarantine' END AS folder,
       count(*) AS records, count(DISTINCT view_id) AS views,
       min(event_ms) AS first_event_ms, max(event_ms) AS last_event_ms
FROM (SELECT DISTINCT log_partition, log_offset, log_ms, event_ms, view_id FROM page_view_log)
GROUP BY ALL

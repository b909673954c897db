SELECT event_ms - (event_ms % 3600000 + 3600000) % 3600000 AS window_start_ms, segment,
       count(*) AS views
FROM page_view_log JOIN member_profiles USING (member_id)
WHERE event_ms BETWEEN log_ms - 86400000 AND log_ms + 86400000
GROUP BY ALL

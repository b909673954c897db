WITH impressions AS (
    SELECT * FROM impression_log
    WHERE is_test IS NOT TRUE AND event_ms BETWEEN log_ms - 86400000 AND log_ms + 86400000
), partners AS (
    SELECT 'views' AS output_name, member_id, view_id AS other_id, event_ms FROM page_view_log
    WHERE event_ms BETWEEN log_ms - 86400000 AND log_ms + 86400000
    UNION ALL
    SELECT 'actions', member_id, action_id, event_ms FROM action_log
    WHERE kind IS DISTINCT FROM 'ping' AND event_ms BETWEEN log_ms - 86400000 AND log_ms + 86400000
)
SELECT output_name, member_id, impression_id, other_id, p.event_ms - i.event_ms AS gap_ms
FROM impressions i JOIN partners p USING (member_id)
WHERE abs(p.event_ms - i.event_ms) <= 60000

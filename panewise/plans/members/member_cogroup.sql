WITH activity AS (
    SELECT member_id, log_ms, view_id FROM page_view_log
    UNION ALL BY NAME SELECT member_id, log_ms, impression_id FROM impression_log
    UNION ALL BY NAME SELECT member_id, log_ms, action_id FROM action_log
    UNION ALL BY NAME SELECT member_id, log_ms, change_seq FROM setting_changes
)
SELECT member_id, count(DISTINCT view_id) AS views, count(DISTINCT impression_id) AS impressions,
       count(DISTINCT action_id) AS actions, count(DISTINCT change_seq) AS changes,
       min(log_ms) AS first_log_ms, max(log_ms) AS last_log_ms
FROM activity
WHERE member_id IS NOT NULL
GROUP BY member_id

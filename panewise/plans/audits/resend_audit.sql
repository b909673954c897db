WITH sendings AS (
    SELECT 'page_view_log' AS log_name, view_id AS id, log_partition, log_offset, log_ms,
           to_json(struct_pack(event_ms, msg_key, member_id, page_id, prev_view_id, query_string,
                               device, experiments, load_ms)) AS content
    FROM page_view_log
    UNION ALL
    SELECT 'impression_log', impression_id, log_partition, log_offset, log_ms,
           to_json(struct_pack(event_ms, member_id, view_id, campaign, slot, is_test))
    FROM impression_log
    UNION ALL
    SELECT 'action_log', action_id, log_partition, log_offset, log_ms,
           to_json(struct_pack(event_ms, member_id, impression_id, kind))
    FROM action_log
), per_id AS (
    SELECT log_name, id, count(DISTINCT (log_partition, log_offset)) AS positions,
           count(DISTINCT content) AS contents, max(log_ms) - min(log_ms) AS gap_ms
    FROM sendings
    GROUP BY log_name, id
)
SELECT log_name, count(id) AS ids, count(*) FILTER (positions > 1) AS resent,
       count(*) FILTER (contents > 1) AS conflicting, max(gap_ms) AS longest_gap_ms
FROM (VALUES ('page_view_log'), ('impression_log'), ('action_log')) logs(log_name)
LEFT JOIN per_id USING (log_name)
GROUP BY log_name

WITH checked(link, id, is_found) AS (
    SELECT 'view_member', member_id, member_id IN (SELECT member_id FROM member_profiles)
    FROM page_view_log
    UNION ALL
    SELECT 'view_page', page_id, page_id IN (SELECT page_id FROM page_catalog) FROM page_view_log
    UNION ALL
    SELECT 'impression_view', view_id, view_id IN (SELECT view_id FROM page_view_log)
    FROM impression_log
    UNION ALL
    SELECT 'action_impression', impression_id,
           impression_id IN (SELECT impression_id FROM impression_log)
    FROM action_log
    UNION ALL
    SELECT 'change_member', member_id, member_id IN (SELECT member_id FROM member_profiles)
    FROM setting_changes
), links(link) AS (
    VALUES ('view_member'), ('view_page'), ('impression_view'), ('action_impression'),
           ('change_member')
)
SELECT l.link, count(c.link) AS records, count(c.link) - count(id) AS null_keys,
       count(id) FILTER (NOT is_found) AS misses,
       count(DISTINCT id) FILTER (NOT is_found) AS missing_keys
FROM links l LEFT JOIN checked c ON c.link = l.link
GROUP BY l.link

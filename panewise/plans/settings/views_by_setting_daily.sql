WITH versions AS (
    SELECT member_id, last_modified, change_seq, if(is_delete, NULL, setting_name) AS setting_name
    FROM setting_changes
    UNION ALL
    SELECT member_id, last_modified, NULL, setting_name FROM settings_dump
), in_force AS (
    SELECT v.member_id, event_ms, setting_name
    FROM page_view_log v
    LEFT JOIN versions s ON s.member_id = v.member_id AND last_modified <= event_ms
    WHERE v.member_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY log_partition, log_offset
        ORDER BY last_modified DESC, change_seq DESC NULLS LAST
    ) = 1
)
SELECT event_ms - (event_ms % 86400000 + 86400000) % 86400000 AS day_ms, setting_name,
       count(*) AS views, count(DISTINCT member_id) AS members
FROM in_force
GROUP BY ALL

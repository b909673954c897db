WITH actions AS (
    SELECT * FROM action_log
    QUALIFY row_number() OVER (
        PARTITION BY action_id ORDER BY log_ms, log_partition, log_offset
    ) = 1
), views AS (
    SELECT * FROM page_view_log
    QUALIFY row_number() OVER (
        PARTITION BY view_id ORDER BY log_ms, log_partition, log_offset
    ) = 1
)
SELECT action_id, a.member_id, view_id, page_id, a.event_ms - v.event_ms AS gap_ms
FROM actions a
LEFT JOIN views v
    ON v.member_id = a.member_id AND v.event_ms BETWEEN a.event_ms - 1800000 AND a.event_ms
QUALIFY row_number() OVER (PARTITION BY action_id ORDER BY v.event_ms DESC, view_id DESC) = 1

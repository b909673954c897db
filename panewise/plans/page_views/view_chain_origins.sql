WITH RECURSIVE views AS (
    SELECT * FROM page_view_log
    QUALIFY row_number() OVER (
        PARTITION BY view_id ORDER BY log_ms, log_partition, log_offset
    ) = 1
), chains AS (
    SELECT view_id, view_id AS origin_view_id, page_id AS origin_page_id, 0 AS depth
    FROM views
    WHERE prev_view_id IS NULL OR prev_view_id NOT IN (SELECT view_id FROM views)
    UNION ALL
    SELECT v.view_id, origin_view_id, origin_page_id, depth + 1
    FROM chains c JOIN views v ON v.prev_view_id = c.view_id
)
SELECT view_id, origin_view_id, origin_page_id, depth
FROM views LEFT JOIN chains USING (view_id)

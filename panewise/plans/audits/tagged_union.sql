SELECT 0 AS tag, msg_value AS v0 FROM message_log
UNION ALL BY NAME
SELECT 1 AS tag, reading AS v1 FROM metric_log
UNION ALL BY NAME
SELECT 2 AS tag, view_id AS v2_view_id, page_id AS v2_page_id FROM page_view_log

SELECT view_id, v.member_id, event_ms, change_seq,
       if(is_delete, NULL, c.setting_name) AS setting_name
FROM (SELECT *, row_number() OVER () AS row_id FROM page_view_log) v
LEFT JOIN setting_changes c ON c.member_id = v.member_id AND last_modified <= event_ms
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY last_modified DESC, change_seq DESC) = 1

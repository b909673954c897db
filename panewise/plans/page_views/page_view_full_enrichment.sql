WITH latest AS (
    SELECT * FROM setting_changes
    QUALIFY row_number() OVER (
        PARTITION BY member_id ORDER BY last_modified DESC, change_seq DESC
    ) = 1
)
SELECT view_id, v.member_id, v.page_id, setting_name, segment, section,
       (s.member_id IS NULL)::INT + (p.member_id IS NULL)::INT + (c.page_id IS NULL)::INT AS misses
FROM page_view_log v
LEFT JOIN (FROM latest WHERE NOT is_delete) s ON s.member_id = v.member_id
LEFT JOIN member_profiles p ON p.member_id = v.member_id
LEFT JOIN page_catalog c ON c.page_id = v.page_id

WITH latest AS (
    SELECT * FROM setting_changes
    QUALIFY row_number() OVER (
        PARTITION BY member_id ORDER BY last_modified DESC, change_seq DESC
    ) = 1
)
SELECT view_id, msg_key, setting_name
FROM page_view_log JOIN latest ON msg_key = latest.member_id::VARCHAR
WHERE NOT is_delete

WITH latest AS (
    SELECT * FROM setting_changes
    QUALIFY row_number() OVER (
        PARTITION BY member_id ORDER BY last_modified DESC, change_seq DESC
    ) = 1
)
SELECT member_id::VARCHAR AS member_key, setting_name, last_modified, change_seq
FROM latest
WHERE NOT is_delete

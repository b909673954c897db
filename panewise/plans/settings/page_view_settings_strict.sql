WITH latest AS (
    SELECT * FROM setting_changes
    QUALIFY row_number() OVER (
        PARTITION BY member_id ORDER BY last_modified DESC, change_seq DESC
    ) = 1
)
SELECT view_id, msg_key,
       CASE WHEN msg_key IS NULL THEN 'no_key'
            WHEN change_seq IS NULL THEN 'unknown'
            WHEN is_delete THEN 'deleted'
            WHEN latest.setting_name IS NULL THEN 'no_name'
            ELSE 'ok' END AS outcome,
       if(outcome = 'ok', latest.setting_name, NULL) AS setting_name
FROM page_view_log LEFT JOIN latest ON msg_key = latest.member_id::VARCHAR

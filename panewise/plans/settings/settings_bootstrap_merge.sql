WITH latest AS (
    SELECT * FROM setting_changes
    QUALIFY row_number() OVER (
        PARTITION BY member_id ORDER BY last_modified DESC, change_seq DESC
    ) = 1
)
SELECT member_id,
       CASE WHEN c.change_seq IS NULL OR d.last_modified > c.last_modified THEN 'kept'
            WHEN c.is_delete THEN if(d.last_modified IS NULL, 'absent', 'deleted')
            ELSE if(d.last_modified IS NULL, 'inserted', 'updated') END AS effect,
       CASE WHEN effect = 'kept' THEN d.setting_name
            WHEN NOT c.is_delete THEN c.setting_name END AS setting_name,
       greatest(d.last_modified, c.last_modified) AS last_modified
FROM settings_dump d FULL JOIN latest c USING (member_id)

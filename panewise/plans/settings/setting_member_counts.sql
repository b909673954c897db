WITH latest AS (
    SELECT * FROM setting_changes
    QUALIFY row_number() OVER (
        PARTITION BY member_id ORDER BY last_modified DESC, change_seq DESC
    ) = 1
)
SELECT setting_name, count(*) AS members
FROM latest
WHERE NOT is_delete
GROUP BY setting_name

WITH effective AS (
    SELECT * FROM setting_changes
    QUALIFY row_number() OVER (PARTITION BY member_id, last_modified ORDER BY change_seq DESC) = 1
)
SELECT member_id, last_modified AS valid_from_ms,
       lead(last_modified) OVER (PARTITION BY member_id ORDER BY last_modified) AS valid_to_ms,
       setting_name, change_seq
FROM effective
QUALIFY NOT is_delete

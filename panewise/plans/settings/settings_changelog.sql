WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY last_modified, change_seq) AS version
    FROM (SELECT DISTINCT * FROM setting_changes)
), arriving AS (
    SELECT *, max(version) OVER (
        PARTITION BY member_id ORDER BY log_ms, change_seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS stored_version
    FROM ranked
)
SELECT a.change_seq, a.member_id,
       CASE WHEN a.version < s.version THEN 'stale'
            WHEN a.is_delete THEN 'delete'
            WHEN NOT s.is_delete THEN 'update'
            ELSE 'insert' END AS effect,
       if(s.is_delete, NULL, s.setting_name) AS old_name,
       CASE effect WHEN 'stale' THEN old_name WHEN 'delete' THEN NULL
            ELSE a.setting_name END AS new_name
FROM arriving a LEFT JOIN ranked s ON s.version = a.stored_version

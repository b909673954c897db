WITH versions AS (
    SELECT *, struct_pack(last_modified, change_seq, name := if(is_delete, NULL, setting_name)) AS v
    FROM setting_changes
), looked_up AS (
    SELECT p.log_ms - (p.log_ms % 86400000 + 86400000) % 86400000 AS day_ms,
           (SELECT max(v) FROM versions c
            WHERE c.member_id = p.member_id AND c.log_ms <= p.log_ms) AS known,
           (SELECT max(v) FROM versions c
            WHERE c.member_id = p.member_id AND c.last_modified <= p.event_ms) AS in_force
    FROM page_view_log p
    WHERE p.member_id IS NOT NULL
)
SELECT day_ms, count(*) AS views,
       count(*) FILTER (known < in_force OR known IS NULL AND in_force IS NOT NULL) AS too_old,
       count(*) FILTER (known > in_force OR in_force IS NULL AND known IS NOT NULL) AS too_new,
       count(*) FILTER (known.name IS DISTINCT FROM in_force.name) AS wrong_names
FROM looked_up
GROUP BY day_ms

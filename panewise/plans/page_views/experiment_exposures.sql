WITH listed AS (
    SELECT view_id, member_id, (generate_subscripts(experiments, 1) - 1)::INT AS list_index,
           unnest(experiments) AS experiment
    FROM page_view_log
)
SELECT * FROM listed WHERE experiment <> ''

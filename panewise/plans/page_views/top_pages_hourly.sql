WITH counts AS (
    SELECT event_ms - (event_ms % 3600000 + 3600000) % 3600000 AS hour_ms, page_id,
           count(DISTINCT view_id) AS views
    FROM page_view_log
    WHERE page_id IS NOT NULL
    GROUP BY ALL
)
SELECT hour_ms,
       row_number() OVER (PARTITION BY hour_ms ORDER BY views DESC, page_id)::INT AS place,
       page_id, views, title
FROM counts LEFT JOIN page_catalog USING (page_id)
QUALIFY place <= 10

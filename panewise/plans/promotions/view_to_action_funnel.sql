WITH views AS (
    SELECT * FROM page_view_log
    QUALIFY row_number() OVER (
        PARTITION BY view_id ORDER BY log_ms, log_partition, log_offset
    ) = 1
), impressions AS (
    SELECT * FROM impression_log WHERE is_test IS NOT TRUE
), clicks AS (
    SELECT * FROM impressions
    WHERE impression_id IN (SELECT impression_id FROM action_log WHERE kind = 'click')
)
SELECT section, count(*) AS views,
       count(*) FILTER (view_id IN (SELECT view_id FROM impressions)) AS shown,
       count(*) FILTER (view_id IN (SELECT view_id FROM clicks)) AS clicked
FROM views LEFT JOIN page_catalog USING (page_id)
GROUP BY section

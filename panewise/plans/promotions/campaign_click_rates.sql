WITH impressions AS (
    SELECT * FROM impression_log
    QUALIFY row_number() OVER (
        PARTITION BY impression_id ORDER BY log_ms, log_partition, log_offset
    ) = 1
), marked AS (
    SELECT campaign, event_ms - (event_ms % 86400000 + 86400000) % 86400000 AS day_ms,
           EXISTS (
               SELECT 1 FROM action_log a
               WHERE a.impression_id = i.impression_id AND kind = 'click'
                 AND abs(a.event_ms - i.event_ms) <= 1800000
           ) AS is_clicked
    FROM impressions i
    WHERE is_test IS NOT TRUE
)
SELECT campaign, day_ms, count(*) AS impressions, count(*) FILTER (is_clicked) AS clicked,
       avg(is_clicked::INT) AS click_rate
FROM marked
GROUP BY campaign, day_ms

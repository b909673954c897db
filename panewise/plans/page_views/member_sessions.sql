WITH records AS (
    SELECT DISTINCT log_partition, log_offset, member_id, event_ms
    FROM page_view_log
    WHERE member_id IS NOT NULL AND event_ms BETWEEN log_ms - 86400000 AND log_ms + 86400000
), gaps AS (
    SELECT *, event_ms - lag(event_ms) OVER (PARTITION BY member_id ORDER BY event_ms) AS gap_ms
    FROM records
), numbered AS (
    SELECT *,
           count(*) FILTER (gap_ms > 1800000) OVER (PARTITION BY member_id ORDER BY event_ms) AS n
    FROM gaps
)
SELECT member_id, min(event_ms) AS first_event_ms, max(event_ms) AS last_event_ms, count(*) AS views
FROM numbered
GROUP BY member_id, n

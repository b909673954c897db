WITH RECURSIVE timers(pane_index, fired_ms) AS (
    SELECT 0::BIGINT, min(log_ms) + 300000 FROM metric_log HAVING count(*) > 0
    UNION ALL
    SELECT pane_index + 1, min(log_ms) + 300000
    FROM timers JOIN metric_log ON log_ms >= fired_ms
    GROUP BY pane_index
)
SELECT pane_index, 'EARLY' AS timing, fired_ms,
       sum(coalesce(sum(reading), 0)) OVER (ORDER BY pane_index)::BIGINT AS total
FROM timers JOIN metric_log ON log_ms >= fired_ms - 300000 AND log_ms < fired_ms
GROUP BY pane_index, fired_ms
UNION ALL
SELECT (SELECT count(*) FROM timers), 'ON_TIME', NULL, coalesce(sum(reading), 0)::BIGINT
FROM metric_log

WITH RECURSIVE watermarks AS (
    SELECT log_ms, max(max(least(event_ms, log_ms))) OVER (ORDER BY log_ms) AS watermark_ms
    FROM metric_log
    GROUP BY log_ms
), placed AS (
    SELECT *, event_ms - (event_ms % 3600000 + 3600000) % 3600000 AS window_start_ms FROM metric_log
), deadlines AS (
    SELECT window_start_ms, min(log_ms) AS closed_ms,
           min(log_ms) FILTER (watermark_ms >= window_start_ms + 7200000) AS expired_ms
    FROM (SELECT DISTINCT window_start_ms FROM placed)
    LEFT JOIN watermarks ON watermark_ms >= window_start_ms + 3600000
    GROUP BY ALL
), kept AS (
    SELECT *, dense_rank() OVER (ORDER BY metric_key, window_start_ms) AS group_id
    FROM placed JOIN deadlines USING (window_start_ms)
    WHERE expired_ms IS NULL OR log_ms <= expired_ms
), timers(group_id, closed_ms, fired_ms) AS (
    SELECT group_id, closed_ms, min(log_ms) + 300000 FROM kept GROUP BY ALL
    UNION ALL
    SELECT t.group_id, t.closed_ms, min(log_ms) + 300000
    FROM timers t JOIN kept k ON k.group_id = t.group_id AND log_ms >= fired_ms
    GROUP BY ALL
), firings(group_id, timing, fired_ms, covers_ms) AS (
    SELECT group_id, 'EARLY', fired_ms, fired_ms - 1
    FROM timers WHERE closed_ms IS NULL OR fired_ms <= closed_ms
    UNION ALL
    SELECT DISTINCT group_id, 'ON_TIME', closed_ms, closed_ms
    FROM kept WHERE closed_ms IS NULL OR log_ms <= closed_ms
    UNION ALL
    SELECT DISTINCT group_id, 'LATE', log_ms, log_ms FROM kept WHERE log_ms > closed_ms
)
SELECT metric_key, window_start_ms,
       row_number() OVER (PARTITION BY f.group_id ORDER BY covers_ms NULLS LAST) - 1 AS pane_index,
       timing, fired_ms, coalesce(sum(reading), 0)::BIGINT AS total
FROM firings f JOIN kept k ON k.group_id = f.group_id AND log_ms <= coalesce(covers_ms, log_ms)
GROUP BY f.group_id, metric_key, window_start_ms, timing, fired_ms, covers_ms

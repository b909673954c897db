WITH RECURSIVE judged AS (
    SELECT *, event_ms - (event_ms % 5000 + 5000) % 5000 AS window_start_ms,
           max(least(event_ms, log_ms)) OVER (
               ORDER BY log_ms RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS watermark_ms
    FROM message_log
), kept AS (
    SELECT * FROM judged WHERE watermark_ms IS NULL OR watermark_ms < window_start_ms + 6000
), timers(window_start_ms, pane_index, fired_ms) AS (
    SELECT window_start_ms, 0::BIGINT, min(log_ms) + 5000 FROM kept GROUP BY window_start_ms
    UNION ALL
    SELECT window_start_ms, pane_index + 1, min(log_ms) + 5000
    FROM timers JOIN kept USING (window_start_ms)
    WHERE log_ms >= fired_ms
    GROUP BY window_start_ms, pane_index
)
SELECT window_start_ms, pane_index, fired_ms, count(*) AS messages
FROM timers JOIN kept USING (window_start_ms)
WHERE log_ms >= fired_ms - 5000 AND log_ms < fired_ms
GROUP BY ALL

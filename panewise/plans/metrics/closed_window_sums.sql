WITH watermarks AS (
    SELECT log_ms, max(max(least(event_ms, log_ms))) OVER (ORDER BY log_ms) AS watermark_ms
    FROM metric_log
    GROUP BY log_ms
), placed AS (
    SELECT *, event_ms - (event_ms % 3600000 + 3600000) % 3600000 AS window_start_ms FROM metric_log
), closings AS (
    SELECT window_start_ms, min(log_ms) AS closed_ms
    FROM (SELECT DISTINCT window_start_ms FROM placed)
    LEFT JOIN watermarks ON watermark_ms >= window_start_ms + 3600000
    GROUP BY ALL
)
SELECT window_start_ms, closed_ms, count(*) AS records, coalesce(sum(reading), 0)::BIGINT AS total
FROM placed JOIN closings USING (window_start_ms)
WHERE closed_ms IS NULL OR log_ms <= closed_ms
GROUP BY ALL

WITH placed AS (
    SELECT metric_key, reading,
           event_ms - (event_ms % 300000 + 300000) % 300000
               - unnest([0, 300000, 600000]) AS window_start_ms
    FROM metric_log
    WHERE reading IS NOT NULL AND event_ms BETWEEN log_ms - 86400000 AND log_ms + 86400000
)
SELECT metric_key, window_start_ms, count(*) AS readings, avg(reading) AS mean_reading
FROM placed
GROUP BY ALL

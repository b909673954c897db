SELECT metric_key, event_ms - (event_ms % 3600000 + 3600000) % 3600000 AS window_start_ms,
       count(reading) AS readings, coalesce(sum(reading), 0)::BIGINT AS total,
       max(reading) AS max_reading, avg(reading) AS mean_reading
FROM (SELECT DISTINCT * FROM metric_log)
WHERE event_ms BETWEEN log_ms - 86400000 AND log_ms + 86400000
GROUP BY ALL

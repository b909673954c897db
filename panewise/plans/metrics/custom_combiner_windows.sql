SELECT event_ms - (event_ms % 3600000 + 3600000) % 3600000 AS window_start_ms,
       count(*) AS readings,
       max(reading)::BIGINT - min(reading) AS spread,
       sqrt(sum(reading::HUGEINT * reading) / count(*)) AS root_mean_square
FROM metric_log
WHERE reading IS NOT NULL AND event_ms BETWEEN log_ms - 86400000 AND log_ms + 86400000
GROUP BY ALL

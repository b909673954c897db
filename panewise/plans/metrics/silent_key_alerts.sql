SELECT metric_key, log_ms AS last_seen_ms, log_ms + 1800000 AS fired_ms
FROM (SELECT DISTINCT metric_key, log_ms FROM metric_log WHERE metric_key IS NOT NULL)
QUALIFY fired_ms <= coalesce(
    lead(log_ms) OVER (PARTITION BY metric_key ORDER BY log_ms),
    (SELECT max(log_ms) FROM metric_log)
)

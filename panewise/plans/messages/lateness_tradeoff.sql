WITH judged AS (
    SELECT *, event_ms - (event_ms % 5000 + 5000) % 5000 AS window_start_ms,
           max(least(event_ms, log_ms)) OVER (
               ORDER BY log_ms RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS watermark_ms
    FROM message_log
)
SELECT lateness_ms,
       (SELECT count(*) FROM message_log) - count(log_ms) AS kept,
       count(log_ms) AS dropped,
       count(DISTINCT window_start_ms) AS windows_affected
FROM (SELECT unnest([0, 1000, 5000, 60000, 300000])::BIGINT AS lateness_ms)
LEFT JOIN judged ON watermark_ms - window_start_ms - 5000 >= lateness_ms
GROUP BY lateness_ms

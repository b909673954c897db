WITH judged AS (
    SELECT *, event_ms - (event_ms % 5000 + 5000) % 5000 AS window_start_ms,
           max(least(event_ms, log_ms)) OVER (
               ORDER BY log_ms RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS watermark_ms
    FROM message_log
), timed AS (
    SELECT *, min(log_ms) FILTER (is_kept) OVER (PARTITION BY window_start_ms) + 5000 AS fired_ms
    FROM (SELECT *, coalesce(watermark_ms < window_start_ms + 6000, true) AS is_kept FROM judged)
)
SELECT window_start_ms, fired_ms,
       count(*) FILTER (is_kept AND log_ms < fired_ms) AS messages,
       count(*) - messages AS missed,
       'Count in window is ' || messages AS line
FROM timed
WHERE fired_ms IS NOT NULL
GROUP BY window_start_ms, fired_ms

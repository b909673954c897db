WITH RECURSIVE arrivals AS (
    SELECT *, dense_rank() OVER (ORDER BY metric_key) AS key_id,
           min(log_ms) OVER (
               PARTITION BY metric_key ORDER BY log_ms
               RANGE BETWEEN 300000 FOLLOWING AND UNBOUNDED FOLLOWING
           ) AS next_opened_ms
    FROM metric_log
), panes(key_id, pane_index, opened_ms) AS (
    SELECT key_id, 0::BIGINT, min(log_ms) FROM arrivals GROUP BY key_id
    UNION ALL
    SELECT DISTINCT p.key_id, pane_index + 1, next_opened_ms
    FROM panes p JOIN arrivals a ON a.key_id = p.key_id AND log_ms = opened_ms
    WHERE next_opened_ms IS NOT NULL
), placed AS (
    SELECT metric_key, reading, max(pane_index) OVER so_far AS pane_index,
           max(opened_ms) OVER so_far + 300000 AS fired_ms
    FROM arrivals a LEFT JOIN panes p ON a.key_id = p.key_id AND log_ms = opened_ms
    WINDOW so_far AS (PARTITION BY a.key_id ORDER BY log_ms)
)
SELECT metric_key, pane_index, fired_ms, count(*) AS records,
       coalesce(sum(reading), 0)::BIGINT AS total
FROM placed
GROUP BY ALL

WITH records AS (
    SELECT DISTINCT *, log_ms - (log_ms % 86400000 + 86400000) % 86400000 AS day_ms
    FROM metric_log
    WHERE metric_key IS NOT NULL AND reading IS NOT NULL
), trained AS (
    SELECT *, count(*) OVER earlier AS n, sum(reading) OVER earlier AS total,
           sum(reading::HUGEINT * reading) OVER earlier AS squares
    FROM records
    WINDOW earlier AS (
        PARTITION BY metric_key ORDER BY day_ms RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT log_partition, log_offset, metric_key, n AS trained_on,
       CASE WHEN n >= 10 AND n * squares > total * total
            THEN (n * reading - total) / sqrt(n * squares - total * total) END AS score
FROM trained

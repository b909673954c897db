SELECT log_partition, log_offset, metric_key, reading,
       max(reading) OVER (
           PARTITION BY metric_key ORDER BY log_ms, log_partition, log_offset
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS previous_high
FROM metric_log
WHERE reading IS NOT NULL
QUALIFY previous_high IS NULL OR reading > previous_high

SELECT 'max' AS output_name, NULL AS metric_key, max(reading) AS max_reading, NULL AS mean_reading
FROM metric_log
UNION ALL
SELECT 'mean', metric_key, NULL, avg(reading)
FROM metric_log
GROUP BY metric_key

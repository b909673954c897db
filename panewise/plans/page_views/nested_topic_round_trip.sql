WITH judged AS (
    SELECT DISTINCT ON (log_partition, log_offset) *,
           CASE WHEN device IS NOT NULL AND device.platform IS NULL THEN 'device.platform'
                ELSE 'experiments[' || (list_position(experiments, NULL) - 1) || ']' END AS fault
    FROM page_view_log
)
SELECT log_partition, log_offset, msg_key, fault, view_id, event_ms, query_string,
       device.platform AS platform, device.app_version AS app_version,
       len(experiments)::INTEGER AS experiment_count,
       CASE WHEN experiments = [] THEN '' ELSE array_to_string(experiments, ',') END AS experiment_list
FROM judged WHERE fault IS NULL
UNION ALL BY NAME
SELECT log_partition, log_offset, msg_key, fault FROM judged WHERE fault IS NOT NULL

WITH records AS (
    SELECT DISTINCT log_name, log_partition, log_offset, event_ms,
           log_ms - (log_ms % 3600000 + 3600000) % 3600000 AS first_hour,
           -- An action's reach lies within one cell only if both begin at the same instant.
           CASE WHEN log_name = 'action_log' AND (event_ms - 1800000) % 3600001 != 0
                THEN 2 ELSE 1 END AS cells
    FROM (
        SELECT 'impression_log' AS log_name, * FROM impression_log
        UNION ALL BY NAME SELECT 'action_log' AS log_name, * FROM action_log
    )
    WHERE impression_id IS NOT NULL AND event_ms BETWEEN log_ms - 86400000 AND log_ms + 86400000
), newest AS (
    SELECT hour_ms,
           max(event_ms) FILTER (log_name = 'impression_log') AS impression_ms,
           max(event_ms) FILTER (log_name = 'action_log') AS action_ms
    FROM (SELECT DISTINCT first_hour AS hour_ms FROM records) JOIN records ON first_hour <= hour_ms
    GROUP BY hour_ms
), held AS (
    SELECT *, (
        SELECT min(hour_ms) FROM newest
        WHERE event_ms + 1800000 < impression_ms - 172800001
            AND event_ms + 1800000 < action_ms - 172800001
    ) AS last_hour
    FROM records
), hours AS (
    SELECT DISTINCT log_name, unnest([first_hour, last_hour]) AS hour_ms FROM held
)
SELECT log_name, hour_ms,
       sum(if(first_hour = hour_ms, cells, 0))::BIGINT AS arrived,
       sum(if(last_hour = hour_ms, cells, 0))::BIGINT AS expired,
       sum(if(first_hour > hour_ms OR last_hour <= hour_ms, 0, cells))::BIGINT AS held
FROM hours JOIN held USING (log_name)
WHERE hour_ms IS NOT NULL
GROUP BY log_name, hour_ms

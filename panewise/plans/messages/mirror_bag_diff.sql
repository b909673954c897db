WITH expected AS (
    SELECT event_ms, msg_key, msg_value FROM (SELECT DISTINCT * FROM message_log)
), actual AS (
    SELECT event_ms, msg_key, msg_value FROM (SELECT DISTINCT * FROM mirror_log)
)
SELECT *, 'missing' AS side, count(*) AS copies
FROM (FROM expected EXCEPT ALL FROM actual)
GROUP BY ALL
UNION ALL
SELECT *, 'unexpected', count(*)
FROM (FROM actual EXCEPT ALL FROM expected)
GROUP BY ALL

WITH gaps AS (
    SELECT min(abs(a.event_ms::HUGEINT - i.event_ms)) AS gap_ms
    FROM action_log a LEFT JOIN impression_log i
        ON a.impression_id = i.impression_id
        AND i.event_ms BETWEEN i.log_ms - 86400000 AND i.log_ms + 86400000
    WHERE a.impression_id IS NOT NULL
        AND a.event_ms BETWEEN a.log_ms - 86400000 AND a.log_ms + 86400000
    GROUP BY a.log_partition, a.log_offset
)
SELECT bound_ms::BIGINT AS bound_ms,
       (SELECT count(*) FROM gaps WHERE gap_ms <= bound_ms) AS paired,
       (SELECT count(*) FROM gaps WHERE gap_ms > bound_ms) AS cut_off,
       (SELECT count(*) FROM gaps WHERE gap_ms IS NULL) AS orphaned
FROM unnest([10000, 60000, 300000, 1800000, 10800000, 86400000]) choices(bound_ms)

WITH impressions AS (
    SELECT DISTINCT * FROM impression_log
    WHERE event_ms BETWEEN log_ms - 86400000 AND log_ms + 86400000
), actions AS (
    SELECT DISTINCT * FROM action_log
    WHERE event_ms BETWEEN log_ms - 86400000 AND log_ms + 86400000
)
SELECT impression_id, action_id, campaign, kind, a.event_ms - i.event_ms AS gap_ms
FROM impressions i JOIN actions a USING (impression_id)
WHERE abs(a.event_ms - i.event_ms) <= 1800000

WITH actions AS (
    SELECT * FROM action_log WHERE event_ms BETWEEN log_ms - 86400000 AND log_ms + 86400000
)
SELECT impression_id, member_id, campaign, event_ms
FROM impression_log i
WHERE event_ms BETWEEN log_ms - 86400000 AND log_ms + 86400000
  AND NOT EXISTS (
      SELECT 1 FROM actions a
      WHERE a.impression_id = i.impression_id AND abs(a.event_ms - i.event_ms) <= 1800000
  )

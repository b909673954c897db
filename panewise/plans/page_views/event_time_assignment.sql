WITH showable AS (
    SELECT view_id,
           CASE WHEN event_ms >= epoch_ms(TIMESTAMP '1900-01-01')
                 AND event_ms < epoch_ms(TIMESTAMP '2200-01-01') THEN event_ms END AS ms
    FROM page_view_log
)
SELECT view_id, epoch_ms(ms) AS event_time,
       epoch_ms(ms - (ms % 5000 + 5000) % 5000) AS window_start,
       window_start + INTERVAL 5 SECOND AS window_end,
       window_end + INTERVAL 1 SECOND AS expires_at
FROM showable

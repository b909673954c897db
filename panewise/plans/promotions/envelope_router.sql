SELECT unnest(
           CASE WHEN kind = 'click' THEN ['engagement', 'billing']
                WHEN kind IN ('like', 'share') THEN ['engagement']
                WHEN kind IN ('hide', 'report') THEN ['moderation']
                WHEN kind = 'ping' THEN []
                ELSE ['unrouted'] END
       ) AS output_name,
       member_id::VARCHAR AS out_key, action_id, kind, log_partition, log_offset
FROM action_log

SELECT view_id, v.page_id,
       CASE WHEN c.page_id IS NULL THEN 404
            WHEN page_state = 'live' THEN 200
            WHEN page_state = 'retired' THEN 410
            WHEN page_state = 'offline' THEN NULL
            ELSE 500 END AS status,
       if(status = 200, title, NULL) AS body,
       if(status IS NULL, 'failed', 'completed') AS outcome
FROM page_view_log v LEFT JOIN page_catalog c ON c.page_id = v.page_id

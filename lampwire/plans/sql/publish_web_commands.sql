SELECT request_id, device_id, received_at, topic, CAST(NULL AS VARCHAR) AS key,
       CASE WHEN content IS NULL OR content = ''
            THEN json_object('source', 'Web', 'light', coalesce(light, 'pisca'))
            ELSE json_object('source', 'Web', 'light', coalesce(light, 'pisca'), 'content', content) END::VARCHAR AS value
FROM web_requests

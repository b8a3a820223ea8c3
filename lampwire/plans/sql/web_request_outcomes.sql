SELECT request_id, topic,
       coalesce(topic IN ('qr-code-content-topic', 'source-db-topic', 'save-data-db-topic'), false) AS archived,
       CASE WHEN topic IN ('qr-code-content-topic', 'source-db-topic', 'save-data-db-topic') AND content <> ''
            THEN content END AS archived_content,
       CASE WHEN topic IN ('qr-code-content-topic', 'source-db-topic', 'save-data-db-topic',
                           'source-light-topic', 'light-control-topic')
            THEN coalesce(light, 'pisca') END AS control_light,
       CASE WHEN topic IN ('qr-code-content-topic', 'source-db-topic', 'save-data-db-topic',
                           'source-light-topic', 'light-control-topic')
            THEN CASE coalesce(light, 'pisca') WHEN 'acende' THEN 'on' WHEN 'apaga' THEN 'off'
                                               WHEN 'pisca' THEN 'blink' ELSE 'none' END END AS action
FROM web_requests

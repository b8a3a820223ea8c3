SELECT scan_id,
       json_object('schema', json_object('type', 'struct', 'optional', false, 'fields', json_array(
                     json_object('field', 'source', 'type', 'string', 'optional', false),
                     json_object('field', 'light', 'type', 'string', 'optional', false),
                     json_object('field', 'content', 'type', 'string', 'optional', false))),
                   'payload', json_object('source', 'mobile', 'light', 'pisca', 'content', content))::VARCHAR AS value
FROM qr_scans WHERE content IS NOT NULL

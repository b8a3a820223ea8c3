SELECT scan_id, device_id, scanned_at, 'qr-code-read-topic' AS topic,
       json_object('source', 'mobile', 'light', 'pisca', 'content', content)::VARCHAR AS value
FROM qr_scans WHERE content IS NOT NULL

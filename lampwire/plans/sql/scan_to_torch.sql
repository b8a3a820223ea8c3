SELECT scan_id, device_id, content AS archived_content,
       '{"light":"pisca","source":"mobile"}' AS control_value, 'blink' AS action
FROM qr_scans WHERE content IS NOT NULL

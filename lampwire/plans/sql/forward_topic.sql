SELECT 'qr-code-content-topic:' || "partition" || ':' || "offset" AS msg_id, 'source-db-topic' AS topic,
       "partition", "offset", "timestamp", key, value, device_id
FROM (SELECT DISTINCT * FROM bus_records WHERE topic = 'qr-code-content-topic')

WITH sent AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", device_id FROM bus_records
  WHERE topic IN ('qr-code-content-topic', 'source-db-topic', 'save-data-db-topic',
                  'source-light-topic', 'light-control-topic') AND device_id IS NOT NULL),
last AS (SELECT device_id, max(received_at) AS last_receipt_at FROM delivery_receipts
         WHERE device_id IS NOT NULL GROUP BY device_id)
SELECT s.device_id, l.last_receipt_at, count(*) AS unacknowledged, min(s."timestamp") AS first_sent_at,
       max(s."timestamp") AS last_sent_at
FROM sent s LEFT JOIN last l ON s.device_id = l.device_id
WHERE l.last_receipt_at IS NULL OR s."timestamp" > l.last_receipt_at
GROUP BY s.device_id, l.last_receipt_at

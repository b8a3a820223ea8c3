WITH d AS (
  SELECT DISTINCT topic || ':' || "partition" || ':' || "offset" AS msg_id, topic AS entry_topic, "partition",
         "offset", "timestamp", key, device_id, value, list_position(['qr-code-content-topic', 'source-db-topic', 'save-data-db-topic', 'source-light-topic', 'light-control-topic'], topic) AS pos
  FROM bus_records
  WHERE topic IN ('qr-code-content-topic', 'source-db-topic', 'save-data-db-topic',
                  'source-light-topic', 'light-control-topic'))
SELECT s.subscriber, d.msg_id, d.value
FROM d, (SELECT unnest(['archive', 'strip_hop']) AS subscriber) s
WHERE d.pos <= 3

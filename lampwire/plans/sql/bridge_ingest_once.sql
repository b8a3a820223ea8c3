SELECT landing_id, device_id, 'qr-code-content-topic' AS topic, received_at AS "timestamp",
       CAST(NULL AS VARCHAR) AS key,
       CASE WHEN payload IS NOT NULL THEN try(decode(payload)) END AS value,
       CASE WHEN payload IS NULL THEN 'null_payload' WHEN try(decode(payload)) IS NULL THEN 'invalid_utf8' END AS error
FROM device_messages
WHERE device_topic = 'qr-code-read-topic'
  AND landing_id IN (SELECT landing_id FROM (
WITH w AS (
  SELECT *, max(received_at) OVER (PARTITION BY device_id, device_topic, payload
                                   ORDER BY received_at, landing_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM device_messages)
SELECT landing_id, device_id, device_topic, received_at, dup
FROM w
WHERE NOT (dup AND coalesce(epoch_us(received_at) - epoch_us(prev) <= 60000000, false))
))

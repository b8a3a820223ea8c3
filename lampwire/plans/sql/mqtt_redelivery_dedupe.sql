WITH w AS (
  SELECT *, max(received_at) OVER (PARTITION BY device_id, device_topic, payload
                                   ORDER BY received_at, landing_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM device_messages)
SELECT landing_id, device_id, device_topic, received_at, dup
FROM w
WHERE NOT (dup AND coalesce(epoch_us(received_at) - epoch_us(prev) <= 60000000, false))

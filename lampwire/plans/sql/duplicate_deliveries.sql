SELECT msg_id, count(*) AS receipts, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       CAST(floor((epoch_us(max(received_at)) - epoch_us(min(received_at))) / 1000) AS BIGINT) AS spread_ms
FROM delivery_receipts
GROUP BY msg_id
HAVING count(*) >= 2

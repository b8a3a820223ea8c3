SELECT topic, "partition", "offset", "timestamp", key, value, device_id
FROM bus_records
WHERE "timestamp" >= TIMESTAMP '2024-03-31 00:00:00' - INTERVAL 168 HOUR

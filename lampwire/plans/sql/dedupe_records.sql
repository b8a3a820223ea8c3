SELECT topic, "partition", "offset",
       any_value("timestamp") AS "timestamp", any_value(key) AS key,
       any_value(value) AS value, any_value(device_id) AS device_id,
       count(*) AS copies
FROM bus_records
GROUP BY topic, "partition", "offset"

SELECT 'A.' || topic AS topic, topic AS source_topic, "partition", "offset", "timestamp", key, value, device_id
FROM (SELECT DISTINCT * FROM bus_records)
WHERE regexp_full_match(topic, '.*') AND NOT starts_with(topic, 'B.')

SELECT DISTINCT topic || ':' || "partition" || ':' || "offset" AS msg_id, topic, key,
       regexp_replace(value, '[0-9]', '#', 'g') AS value
FROM bus_records

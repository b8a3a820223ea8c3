WITH d AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value, device_id
  FROM bus_records
  WHERE topic IN ('qr-code-content-topic', 'source-db-topic', 'save-data-db-topic',
                  'source-light-topic', 'light-control-topic')),
e AS (
  SELECT *, topic || ':' || "partition" || ':' || "offset" AS msg_id,
         list_position(['qr-code-content-topic', 'source-db-topic', 'save-data-db-topic', 'source-light-topic', 'light-control-topic'], topic) AS pos,
         CASE WHEN json_valid(value) THEN value END AS jv,
         coalesce(json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
      AND NOT regexp_matches(regexp_replace(value, '"(?:[^"\\]|\\.)*"', '""', 'g'),
                             ',[ \t\n\r]*[}\]]|NaN|Infinity'), false) AS is_obj
  FROM d),
sent AS (
  SELECT msg_id, topic AS entry_topic, device_id, "timestamp",
         CASE WHEN pos > 3 THEN value
              WHEN is_obj AND len(json_keys(jv)) = len(list_distinct(json_keys(jv))) THEN (SELECT '{' || coalesce(string_agg(to_json(k) || ':' ||
                 coalesce(to_json(json_extract_string(jv, '$."' || k || '"')), 'null'), ',' ORDER BY k), '') || '}'
        FROM unnest(json_keys(jv)) t(k) WHERE k <> 'content')
         END AS value
  FROM e),
firsts AS (SELECT msg_id, count(*) AS receipts, min(received_at) AS first_at FROM delivery_receipts GROUP BY msg_id)
SELECT msg_id, entry_topic, device_id, "timestamp", value
FROM sent WHERE msg_id NOT IN (SELECT msg_id FROM delivery_receipts)

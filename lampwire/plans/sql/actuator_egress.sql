WITH d AS (
  SELECT DISTINCT topic || ':' || "partition" || ':' || "offset" AS msg_id, topic AS entry_topic, "partition",
         "offset", "timestamp", key, device_id, value, list_position(['qr-code-content-topic', 'source-db-topic', 'save-data-db-topic', 'source-light-topic', 'light-control-topic'], topic) AS pos
  FROM bus_records
  WHERE topic IN ('qr-code-content-topic', 'source-db-topic', 'save-data-db-topic',
                  'source-light-topic', 'light-control-topic')),
g AS (SELECT *, CASE WHEN coalesce(json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
      AND NOT regexp_matches(regexp_replace(value, '"(?:[^"\\]|\\.)*"', '""', 'g'),
                             ',[ \t\n\r]*[}\]]|NaN|Infinity'), false) THEN value END AS jv FROM d),
light AS (
  -- value on light-control-topic
  SELECT msg_id, entry_topic, "timestamp", device_id,
         CASE WHEN pos > 3 THEN value
              WHEN jv IS NOT NULL AND len(json_keys(jv)) = len(list_distinct(json_keys(jv))) THEN (SELECT '{' || coalesce(string_agg(to_json(k) || ':' ||
                 coalesce(to_json(json_extract_string(jv, '$."' || k || '"')), 'null'), ',' ORDER BY k), '') || '}'
        FROM unnest(json_keys(jv)) t(k) WHERE k <> 'content') END AS value
  FROM g)
SELECT msg_id, device_id, "timestamp", 'action-topic' AS device_topic, encode(value) AS payload,
       CASE WHEN value IS NULL THEN 'null_value' END AS error
FROM light

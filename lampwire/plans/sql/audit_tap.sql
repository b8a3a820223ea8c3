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
  FROM g),
hops AS (SELECT unnest(['qr-code-content-topic', 'source-db-topic', 'save-data-db-topic', 'source-light-topic', 'light-control-topic']) AS topic, unnest(range(1, 6)) AS hop),
routed AS (
  SELECT h.topic, CASE WHEN h.hop <= 3 OR l.value IS NOT NULL THEN g.value END AS v0, l.value AS lv, h.hop, g.pos,
         g.jv
  FROM g JOIN hops h ON h.hop >= g.pos JOIN light l ON l.msg_id = g.msg_id),
vals AS (
  SELECT topic, CASE WHEN hop <= 3 OR pos > 3 THEN v0 ELSE lv END AS value, jv FROM routed)
SELECT topic AS stage, count(*) AS messages, count(*) FILTER (WHERE value IS NULL) AS bad FROM vals GROUP BY topic
UNION ALL
SELECT 'archive', count(*), count(*) FILTER (WHERE jv IS NULL) FROM g WHERE pos <= 3
UNION ALL
SELECT 'bridge_out', count(*), count(*) FILTER (WHERE value IS NULL) FROM light
UNION ALL
SELECT 'bridge_in', count(*), count(*) FILTER (WHERE payload IS NULL OR try(decode(payload)) IS NULL)
FROM device_messages WHERE device_topic = 'qr-code-read-topic'

-- Every chain topic's rows: entry value up to save-data-db-topic, the strict
-- redaction of 'content' afterwards for records that entered before hop three.
WITH e AS (
  SELECT DISTINCT topic || ':' || "partition" || ':' || "offset" AS msg_id, topic AS entry_topic, "partition",
         "offset", "timestamp", key, device_id, value, list_position(['qr-code-content-topic', 'source-db-topic', 'save-data-db-topic', 'source-light-topic', 'light-control-topic'], topic) AS pos
  FROM bus_records
  WHERE topic IN ('qr-code-content-topic', 'source-db-topic', 'save-data-db-topic',
                  'source-light-topic', 'light-control-topic')),
g AS (
  SELECT *, CASE WHEN coalesce(json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
      AND NOT regexp_matches(regexp_replace(value, '"(?:[^"\\]|\\.)*"', '""', 'g'),
                             ',[ \t\n\r]*[}\]]|NaN|Infinity'), false) THEN value END AS jv FROM e),
s AS (
  SELECT *, CASE WHEN jv IS NOT NULL AND len(json_keys(jv)) = len(list_distinct(json_keys(jv)))
                 THEN (SELECT '{' || coalesce(string_agg(to_json(k) || ':' ||
                 coalesce(to_json(json_extract_string(jv, '$."' || k || '"')), 'null'), ',' ORDER BY k), '') || '}'
        FROM unnest(json_keys(jv)) t(k) WHERE k <> 'content') END AS stripped
  FROM g),
hops AS (SELECT unnest(['qr-code-content-topic', 'source-db-topic', 'save-data-db-topic', 'source-light-topic', 'light-control-topic']) AS topic, unnest(range(1, 6)) AS hop)
SELECT CAST(CASE WHEN s."timestamp" < TIMESTAMP '2024-03-16 00:00:00' THEN 1 ELSE 2 END AS INTEGER) AS run,
       s.msg_id, h.topic, s.entry_topic, s."partition", s."offset", s."timestamp", s.key, s.device_id,
       CASE WHEN h.hop <= 3 OR s.pos > 3 THEN s.value ELSE s.stripped END AS value
FROM s JOIN hops h ON h.hop >= s.pos

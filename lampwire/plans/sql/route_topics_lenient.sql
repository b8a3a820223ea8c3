-- The chain with the original router's string-splitting redaction on hop three.
WITH d AS (
  SELECT DISTINCT topic || ':' || "partition" || ':' || "offset" AS msg_id, topic AS entry_topic, "partition",
         "offset", "timestamp", key, device_id, value, list_position(['qr-code-content-topic', 'source-db-topic', 'save-data-db-topic', 'source-light-topic', 'light-control-topic'], topic) AS pos
  FROM bus_records
  WHERE topic IN ('qr-code-content-topic', 'source-db-topic', 'save-data-db-topic',
                  'source-light-topic', 'light-control-topic')),
pieces AS (
  SELECT msg_id, unnest(string_split(replace(replace(value, '{', ''), '}', ''), ',')) AS piece,
         unnest(generate_series(1, len(string_split(replace(replace(value, '{', ''), '}', ''), ',')))) AS pos
  FROM d WHERE value IS NOT NULL),
parts AS (
  SELECT msg_id, pos, string_split(regexp_replace(piece, ':+$', ''), ':') AS p FROM pieces),
pairs AS (
  SELECT msg_id, pos,
         replace(regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"', '') AS k,
         replace(regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"', '') AS v
  FROM parts WHERE len(p) = 2),
last AS (
  SELECT msg_id, k, arg_max(v, pos) AS v FROM pairs WHERE k <> 'content' GROUP BY msg_id, k),
agg AS (
  SELECT msg_id, string_agg('"' || k || '":"' || v || '"', ',' ORDER BY k) AS body FROM last GROUP BY msg_id),
hops AS (SELECT unnest(['qr-code-content-topic', 'source-db-topic', 'save-data-db-topic', 'source-light-topic', 'light-control-topic']) AS topic, unnest(range(1, 6)) AS hop)
SELECT d.msg_id, h.topic, d.entry_topic, d."partition", d."offset", d."timestamp", d.key, d.device_id,
       CASE WHEN h.hop <= 3 OR d.pos > 3 OR d.value IS NULL THEN d.value
            ELSE '{' || coalesce(agg.body, '') || '}' END AS value
FROM d JOIN hops h ON h.hop >= d.pos LEFT JOIN agg ON d.msg_id = agg.msg_id

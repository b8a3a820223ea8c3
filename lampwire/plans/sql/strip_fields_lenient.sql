-- The router's string-splitting redaction of 'content', for every distinct record.
WITH d AS (
  SELECT DISTINCT topic || ':' || "partition" || ':' || "offset" AS msg_id, value
  FROM bus_records),
pieces AS (
  SELECT msg_id, unnest(string_split(replace(replace(value, '{', ''), '}', ''), ',')) AS piece,
         unnest(generate_series(1, len(string_split(replace(replace(value, '{', ''), '}', ''), ',')))) AS pos
  FROM d WHERE value IS NOT NULL),
parts AS (
  SELECT msg_id, pos, string_split(regexp_replace(piece, ':+$', ''), ':') AS p
  FROM pieces),
pairs AS (
  SELECT msg_id, pos,
         replace(regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"', '') AS k,
         replace(regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"', '') AS v
  FROM parts WHERE len(p) = 2),
last AS (
  SELECT msg_id, k, arg_max(v, pos) AS v FROM pairs WHERE k <> 'content' GROUP BY msg_id, k),
agg AS (
  SELECT msg_id, string_agg('"' || k || '":"' || v || '"', ',' ORDER BY k) AS body FROM last GROUP BY msg_id)
SELECT d.msg_id, d.value,
       CASE WHEN d.value IS NULL THEN NULL ELSE '{' || coalesce(agg.body, '') || '}' END AS stripped
FROM d LEFT JOIN agg ON d.msg_id = agg.msg_id

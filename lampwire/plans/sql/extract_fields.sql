-- The original router's field map of every distinct record.
WITH d AS (
  SELECT DISTINCT topic || ':' || "partition" || ':' || "offset" AS msg_id, value FROM bus_records),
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
  SELECT msg_id, k, arg_max(v, pos) AS v FROM pairs GROUP BY msg_id, k),
m AS (SELECT msg_id, map_from_entries(list({'key': k, 'value': v})) AS fields FROM last GROUP BY msg_id)
SELECT d.msg_id, CASE WHEN d.value IS NOT NULL THEN coalesce(m.fields, MAP {}::MAP(VARCHAR, VARCHAR)) END AS fields
FROM d LEFT JOIN m ON d.msg_id = m.msg_id

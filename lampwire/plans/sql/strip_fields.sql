-- Strict JSON redaction of 'content' for every distinct record: objects without
-- repeated keys are rewritten with string values and sorted keys; anything else is null.
WITH d AS (
  SELECT DISTINCT topic || ':' || "partition" || ':' || "offset" AS msg_id, value FROM bus_records),
p AS (
  SELECT *, coalesce(json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
      AND NOT regexp_matches(regexp_replace(value, '"(?:[^"\\]|\\.)*"', '""', 'g'),
                             ',[ \t\n\r]*[}\]]|NaN|Infinity'), false)
            AND len(json_keys(CASE WHEN json_valid(value) THEN value END))
                = len(list_distinct(json_keys(CASE WHEN json_valid(value) THEN value END))) AS ok
  FROM d),
g AS (SELECT msg_id, value, CASE WHEN ok THEN value END AS jv FROM p)
SELECT msg_id, value, CASE WHEN jv IS NOT NULL THEN (SELECT '{' || coalesce(string_agg(to_json(k) || ':' ||
                 coalesce(to_json(json_extract_string(jv, '$."' || k || '"')), 'null'), ',' ORDER BY k), '') || '}'
        FROM unnest(json_keys(jv)) t(k) WHERE k <> 'content') END AS stripped
FROM g

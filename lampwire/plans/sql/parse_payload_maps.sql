WITH d AS (
  SELECT DISTINCT topic || ':' || "partition" || ':' || "offset" AS msg_id, value FROM bus_records),
g AS (SELECT msg_id, CASE WHEN coalesce(json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
      AND NOT regexp_matches(regexp_replace(value, '"(?:[^"\\]|\\.)*"', '""', 'g'),
                             ',[ \t\n\r]*[}\]]|NaN|Infinity'), false) THEN value END AS jv FROM d)
SELECT msg_id,
       CASE WHEN jv IS NOT NULL AND len(json_keys(jv)) = len(list_distinct(json_keys(jv))) THEN
         map_from_entries(list_transform(json_keys(jv), lambda k: {'key': k, 'value': json_extract_string(jv, '$."' || k || '"')}))
       END AS fields
FROM g

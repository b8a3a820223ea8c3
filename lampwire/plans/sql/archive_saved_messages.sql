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
s AS (SELECT * FROM e WHERE pos <= 3)
SELECT msg_id, device_id, "timestamp",
       CASE WHEN is_obj THEN json_extract_string(jv, '$.source') END AS source,
       CASE WHEN is_obj THEN json_extract_string(jv, '$.light') END AS light,
       CASE WHEN is_obj THEN json_extract_string(jv, '$.content') END AS content,
       CASE WHEN is_obj THEN list_filter(json_keys(jv), lambda k, i: list_position(json_keys(jv), k) = i) END AS fields,
       CASE WHEN NOT is_obj THEN 'not_an_object' END AS error
FROM s

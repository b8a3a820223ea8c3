WITH d AS (
  SELECT DISTINCT topic || ':' || "partition" || ':' || "offset" AS msg_id, value FROM bus_records WHERE topic = 'mqtt'),
p AS (
  SELECT *, coalesce(json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
      AND NOT regexp_matches(regexp_replace(value, '"(?:[^"\\]|\\.)*"', '""', 'g'),
                             ',[ \t\n\r]*[}\]]|NaN|Infinity'), false)
            AND coalesce(json_type(CASE WHEN json_valid(value) THEN value END, '$.schema') = 'OBJECT' AND json_type(CASE WHEN json_valid(value) THEN value END, '$.payload') = 'OBJECT', false) AS ok
  FROM d)
SELECT msg_id,
       CASE WHEN ok THEN json_extract_string(CASE WHEN ok THEN value END, '$.schema.name') END AS schema_name,
       CASE WHEN ok THEN CAST(json_extract_string(CASE WHEN ok THEN value END, '$.schema.fields[*].field') AS VARCHAR[]) END AS field_names,
       CASE WHEN ok THEN json_extract_string(CASE WHEN ok THEN value END, '$.payload.source') END AS source,
       CASE WHEN ok THEN json_extract_string(CASE WHEN ok THEN value END, '$.payload.light') END AS light,
       CASE WHEN ok THEN json_extract_string(CASE WHEN ok THEN value END, '$.payload.content') END AS content,
       CASE WHEN ok THEN TRY_CAST(json_extract_string(CASE WHEN ok THEN value END, '$.payload.battery') AS INTEGER) END AS battery,
       CASE WHEN NOT ok THEN 'not_envelope' END AS error
FROM p

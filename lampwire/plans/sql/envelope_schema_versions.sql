WITH d AS (
  SELECT DISTINCT "partition", "offset", "timestamp", value FROM bus_records WHERE topic = 'mqtt'),
p AS (
  SELECT *, coalesce(json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
      AND NOT regexp_matches(regexp_replace(value, '"(?:[^"\\]|\\.)*"', '""', 'g'),
                             ',[ \t\n\r]*[}\]]|NaN|Infinity'), false)
            AND coalesce(json_type(CASE WHEN json_valid(value) THEN value END, '$.schema') = 'OBJECT'
                         AND json_type(CASE WHEN json_valid(value) THEN value END, '$.payload') = 'OBJECT', false) AS ok
  FROM d),
f AS (
  SELECT "timestamp",
         list_transform(CAST(json_extract(CASE WHEN ok THEN value END, '$.schema.fields') AS JSON[]),
                        lambda x: json_extract_string(x, '$.field') || ':' || json_extract_string(x, '$.type') || ':' ||
                                  CASE WHEN json_extract_string(x, '$.optional') = 'true' THEN 'true' ELSE 'false' END)
           AS signature
  FROM p WHERE ok)
SELECT signature, count(*) AS n, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM f GROUP BY signature

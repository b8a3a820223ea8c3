WITH d AS (
  SELECT DISTINCT "partition", "offset", "timestamp", value FROM bus_records WHERE topic = 'web-notification-topic'),
p AS (SELECT *, coalesce(json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
      AND NOT regexp_matches(regexp_replace(value, '"(?:[^"\\]|\\.)*"', '""', 'g'),
                             ',[ \t\n\r]*[}\]]|NaN|Infinity'), false) AS ok FROM d)
SELECT "partition", "offset", "timestamp",
       CASE WHEN ok AND list_contains(json_keys(CASE WHEN ok THEN value END), 'body') THEN json_extract_string(CASE WHEN ok THEN value END, '$.body') END AS message,
       CASE WHEN NOT ok THEN 'not_json' WHEN NOT list_contains(json_keys(CASE WHEN ok THEN value END), 'body') THEN 'missing_body' END AS error
FROM p

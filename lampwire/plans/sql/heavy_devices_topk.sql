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
c AS (SELECT device_id, count(*) AS commands FROM e
      WHERE topic IN ('qr-code-content-topic', 'source-db-topic', 'save-data-db-topic',
                      'source-light-topic', 'light-control-topic') AND device_id IS NOT NULL
      GROUP BY device_id)
SELECT CAST(rank AS INTEGER) AS rank, device_id, commands FROM (
  SELECT row_number() OVER (ORDER BY commands DESC, device_id) AS rank, device_id, commands FROM c)
WHERE rank <= 10

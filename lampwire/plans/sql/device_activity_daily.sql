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
u AS (
  SELECT device_id, CAST(scanned_at AS DATE) AS day, 1 AS scans, 0 AS requests, 0 AS commands, 0 AS receipts FROM qr_scans
  UNION ALL SELECT device_id, CAST(received_at AS DATE), 0, 1, 0, 0 FROM web_requests
  UNION ALL SELECT device_id, CAST("timestamp" AS DATE), 0, 0, 1, 0 FROM e
  UNION ALL SELECT device_id, CAST(received_at AS DATE), 0, 0, 0, 1 FROM delivery_receipts)
SELECT device_id, day, sum(scans) AS scans, sum(requests) AS requests, sum(commands) AS commands,
       sum(receipts) AS receipts
FROM u WHERE device_id IS NOT NULL GROUP BY device_id, day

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
sent AS (SELECT msg_id, topic AS entry_topic, device_id, "timestamp", value FROM e),
firsts AS (SELECT msg_id, count(*) AS receipts, min(received_at) AS first_at FROM delivery_receipts GROUP BY msg_id),
lat AS (SELECT s.device_id, (epoch_us(f.first_at) - epoch_us(s."timestamp")) / 1000.0 AS ms
        FROM sent s JOIN firsts f ON s.msg_id = f.msg_id WHERE s.device_id IS NOT NULL)
SELECT device_id, count(*) AS received, quantile_cont(ms, 0.5) AS p50_ms, quantile_cont(ms, 0.99) AS p99_ms,
       max(ms) AS max_ms
FROM lat GROUP BY device_id

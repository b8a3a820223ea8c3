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
j AS (SELECT s.entry_topic AS topic, s."timestamp", f.receipts, f.first_at, s.msg_id IS NOT NULL AS is_sent
      FROM sent s FULL OUTER JOIN firsts f ON s.msg_id = f.msg_id)
SELECT CASE WHEN is_sent THEN topic END AS topic,
       count(*) FILTER (WHERE is_sent) AS sent,
       count(*) FILTER (WHERE is_sent AND receipts >= 1) AS received,
       count(*) FILTER (WHERE is_sent AND receipts IS NULL) AS lost,
       count(*) FILTER (WHERE is_sent AND receipts >= 2) AS duplicated,
       coalesce(sum(receipts) FILTER (WHERE NOT is_sent), 0) AS unexpected,
       quantile_cont((epoch_us(first_at) - epoch_us("timestamp")) / 1000.0, 0.5) FILTER (WHERE is_sent AND receipts IS NOT NULL) AS p50_ms,
       quantile_cont((epoch_us(first_at) - epoch_us("timestamp")) / 1000.0, 0.99) FILTER (WHERE is_sent AND receipts IS NOT NULL) AS p99_ms
FROM j GROUP BY CASE WHEN is_sent THEN topic END

-- A record is held at a midnight if it is older, but not older than its topic keeps records.
WITH routed AS (
WITH e AS (
  SELECT DISTINCT topic || ':' || "partition" || ':' || "offset" AS msg_id, topic AS entry_topic, "partition",
         "offset", "timestamp", key, device_id, value, list_position(['qr-code-content-topic', 'source-db-topic', 'save-data-db-topic', 'source-light-topic', 'light-control-topic'], topic) AS pos
  FROM bus_records
  WHERE topic IN ('qr-code-content-topic', 'source-db-topic', 'save-data-db-topic',
                  'source-light-topic', 'light-control-topic')),
g AS (
  SELECT *, CASE WHEN coalesce(json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
      AND NOT regexp_matches(regexp_replace(value, '"(?:[^"\\]|\\.)*"', '""', 'g'),
                             ',[ \t\n\r]*[}\]]|NaN|Infinity'), false) THEN value END AS jv FROM e),
s AS (
  SELECT *, CASE WHEN jv IS NOT NULL AND len(json_keys(jv)) = len(list_distinct(json_keys(jv)))
                 THEN (SELECT '{' || coalesce(string_agg(to_json(k) || ':' ||
                 coalesce(to_json(json_extract_string(jv, '$."' || k || '"')), 'null'), ',' ORDER BY k), '') || '}'
        FROM unnest(json_keys(jv)) t(k) WHERE k <> 'content') END AS stripped
  FROM g),
hops AS (SELECT unnest(['qr-code-content-topic', 'source-db-topic', 'save-data-db-topic', 'source-light-topic', 'light-control-topic']) AS topic, unnest(range(1, 6)) AS hop)
SELECT s.msg_id, h.topic, s.entry_topic, s."partition", s."offset", s."timestamp", s.key, s.device_id,
       CASE WHEN h.hop <= 3 OR s.pos > 3 THEN s.value ELSE s.stripped END AS value
FROM s JOIN hops h ON h.hop >= s.pos),
held AS (
  SELECT topic, "timestamp" AS ts, strlen(value) AS bytes FROM routed
  UNION ALL
  SELECT topic, ts, bytes FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts, strlen(value) AS bytes FROM bus_records
    WHERE topic NOT IN ('qr-code-content-topic', 'source-db-topic', 'save-data-db-topic', 'source-light-topic', 'light-control-topic'))),
kept AS (SELECT h.*, coalesce(d.retention_hours, 168) AS hours FROM held h LEFT JOIN declared_topics d USING (topic)),
nights AS (SELECT unnest(generate_series(date_trunc('day', min(ts)), max(ts) + to_hours(CAST(max(hours) + 48 AS INTEGER)), INTERVAL 1 DAY)) AS as_of FROM kept)
SELECT topic, as_of, count(*) AS records, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
FROM kept JOIN nights ON ts < as_of AND ts >= as_of - to_hours(CAST(hours AS INTEGER))
GROUP BY topic, as_of

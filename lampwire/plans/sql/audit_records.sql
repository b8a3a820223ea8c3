WITH d AS (
  SELECT DISTINCT topic || ':' || "partition" || ':' || "offset" AS msg_id, topic, value,
         list_position(['qr-code-content-topic', 'source-db-topic', 'save-data-db-topic',
                        'source-light-topic', 'light-control-topic'], topic) AS pos
  FROM bus_records
  WHERE topic IN ('qr-code-content-topic', 'source-db-topic', 'save-data-db-topic',
                  'source-light-topic', 'light-control-topic')),
hops AS (SELECT unnest(['qr-code-content-topic', 'source-db-topic', 'save-data-db-topic',
                        'source-light-topic', 'light-control-topic']) AS topic, unnest(range(1, 6)) AS hop),
ok AS (
  SELECT *, coalesce(json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
      AND NOT regexp_matches(regexp_replace(value, '"(?:[^"\\]|\\.)*"', '""', 'g'),
                             ',[ \t\n\r]*[}\]]|NaN|Infinity'), false) AS is_obj,
         len(json_keys(CASE WHEN json_valid(value) THEN value END))
           = len(list_distinct(json_keys(CASE WHEN json_valid(value) THEN value END))) AS nodup
  FROM d),
routed AS (
  SELECT ok.msg_id, h.topic, h.hop,
         CASE WHEN h.hop <= 3 OR ok.pos > 3 THEN ok.value IS NULL ELSE NOT (ok.is_obj AND coalesce(ok.nodup, false)) END AS null_value,
         ok.is_obj
  FROM ok JOIN hops h ON h.hop >= ok.pos)
SELECT topic AS stage, msg_id AS id, null_value AS bad FROM routed
UNION ALL SELECT 'archive', msg_id, NOT is_obj FROM routed WHERE topic = 'save-data-db-topic'
UNION ALL SELECT 'bridge_out', msg_id, null_value FROM routed WHERE topic = 'light-control-topic'
UNION ALL SELECT 'bridge_in', CAST(landing_id AS VARCHAR), payload IS NULL OR try(decode(payload)) IS NULL
FROM device_messages WHERE device_topic = 'qr-code-read-topic'

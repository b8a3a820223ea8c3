WITH t AS (
  SELECT topic, count(*) AS n FROM (SELECT DISTINCT topic, "partition", "offset" FROM bus_records) GROUP BY topic),
d AS (SELECT DISTINCT topic FROM declared_topics),
s AS (
  SELECT coalesce(t.topic, d.topic) AS topic, coalesce(t.n, 0) AS n,
         CASE WHEN d.topic IS NULL THEN 'undeclared' WHEN coalesce(t.n, 0) > 0 THEN 'ok' ELSE 'unused' END AS status
  FROM t FULL OUTER JOIN d ON t.topic = d.topic),
j AS (
  SELECT r.route_id, r.src_topic, r.dst_topic, r.enabled,
         CASE WHEN a.status = 'unused' AND r.src_topic IN (SELECT dst_topic FROM topic_routes WHERE enabled) THEN 'ok'
              ELSE coalesce(a.status, 'undeclared') END AS src_status,
         coalesce(b.status, 'undeclared') AS dst_status,
         coalesce(a.n, 0) AS src_records
  FROM topic_routes r LEFT JOIN s a ON r.src_topic = a.topic LEFT JOIN s b ON r.dst_topic = b.topic)
SELECT * FROM j WHERE src_status <> 'ok' OR dst_status = 'undeclared'

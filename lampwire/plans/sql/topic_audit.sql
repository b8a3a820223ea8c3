WITH t AS (
  SELECT topic, count(*) AS n
  FROM (SELECT DISTINCT topic, "partition", "offset" FROM bus_records)
  GROUP BY topic),
d AS (SELECT DISTINCT topic FROM declared_topics)
SELECT coalesce(t.topic, d.topic) AS topic, coalesce(t.n, 0) AS n,
       CASE WHEN d.topic IS NULL THEN 'undeclared' WHEN coalesce(t.n, 0) > 0 THEN 'ok' ELSE 'unused' END AS status
FROM t FULL OUTER JOIN d ON t.topic = d.topic

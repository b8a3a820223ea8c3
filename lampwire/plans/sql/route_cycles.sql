WITH RECURSIVE edges AS (
  SELECT DISTINCT src_topic, dst_topic FROM topic_routes),
n AS (SELECT count(*) AS k FROM (SELECT src_topic FROM edges UNION SELECT dst_topic FROM edges)),
walk(src_topic, dst_topic, hops) AS (
  SELECT src_topic, dst_topic, 1 FROM edges
  UNION ALL
  SELECT w.src_topic, e.dst_topic, w.hops + 1
  FROM walk w JOIN edges e ON w.dst_topic = e.src_topic, n
  WHERE w.hops < n.k),
reach AS (SELECT src_topic, dst_topic, min(hops) AS hops FROM walk GROUP BY src_topic, dst_topic)
SELECT r.route_id, r.src_topic, r.dst_topic, r.enabled,
       CAST(CASE WHEN r.src_topic = r.dst_topic THEN 1 ELSE reach.hops + 1 END AS INTEGER) AS cycle_length
FROM topic_routes r LEFT JOIN reach ON reach.src_topic = r.dst_topic AND reach.dst_topic = r.src_topic
WHERE r.src_topic = r.dst_topic OR reach.hops IS NOT NULL

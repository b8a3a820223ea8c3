WITH RECURSIVE edges AS (
  SELECT src_topic, dst_topic, bool_or(transform = 'strip') AS strips
  FROM topic_routes WHERE enabled GROUP BY src_topic, dst_topic),
n AS (SELECT count(*) AS k FROM (SELECT src_topic FROM edges UNION SELECT dst_topic FROM edges)),
walk(src_topic, dst_topic, hops, strips) AS (
  SELECT src_topic, dst_topic, 1, strips FROM edges
  UNION ALL
  SELECT w.src_topic, e.dst_topic, w.hops + 1, w.strips OR e.strips
  FROM walk w JOIN edges e ON w.dst_topic = e.src_topic, n
  WHERE w.hops < n.k)
SELECT src_topic, dst_topic, CAST(min(hops) AS INTEGER) AS hops,
       bool_or(strips) FILTER (WHERE hops = (SELECT min(hops) FROM walk w2 WHERE w2.src_topic = walk.src_topic AND w2.dst_topic = walk.dst_topic)) AS strips
FROM walk GROUP BY src_topic, dst_topic

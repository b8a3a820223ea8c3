WITH d AS (SELECT DISTINCT group_id, topic, "partition", committed_offset, committed_at FROM offset_commits),
c AS (
  SELECT group_id, topic, "partition", committed_offset
  FROM (SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                     ORDER BY committed_at DESC, committed_offset DESC) AS rn FROM d)
  WHERE rn = 1),
r AS (SELECT DISTINCT topic, "partition", "offset" FROM bus_records)
SELECT c.group_id, c.topic, c."partition", c.committed_offset,
       count(r."offset") AS lag
FROM c LEFT JOIN r ON r.topic = c.topic AND r."partition" = c."partition" AND r."offset" >= c.committed_offset
GROUP BY c.group_id, c.topic, c."partition", c.committed_offset

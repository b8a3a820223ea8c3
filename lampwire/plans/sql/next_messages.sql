WITH d AS (SELECT DISTINCT group_id, topic, "partition", committed_offset, committed_at FROM offset_commits),
c AS (
  SELECT group_id, topic, "partition", committed_offset
  FROM (SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                     ORDER BY committed_at DESC, committed_offset DESC) AS rn FROM d)
  WHERE rn = 1),
r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM bus_records),
j AS (
  SELECT c.group_id, r.topic, r."partition", r."offset", r."timestamp", r.value,
         row_number() OVER (PARTITION BY c.group_id, c.topic, c."partition" ORDER BY r."offset") AS rank
  FROM c JOIN r ON r.topic = c.topic AND r."partition" = c."partition" AND r."offset" >= c.committed_offset)
SELECT group_id, topic, "partition", CAST(rank AS INTEGER) AS rank, "offset", "timestamp", value
FROM j WHERE rank <= 1

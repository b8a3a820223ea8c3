WITH d AS (SELECT DISTINCT group_id, topic, "partition", committed_offset, committed_at FROM offset_commits),
r AS (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                               ORDER BY committed_at DESC, committed_offset DESC) AS rn,
         count(*) OVER (PARTITION BY group_id, topic, "partition") AS commits
  FROM d)
SELECT group_id, topic, "partition", committed_offset, committed_at, commits
FROM r WHERE rn = 1

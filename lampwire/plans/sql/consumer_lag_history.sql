WITH c AS (SELECT DISTINCT group_id, topic, "partition", committed_offset, committed_at FROM offset_commits),
r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM bus_records),
h AS (SELECT c.*, max(r."offset") AS head FROM c LEFT JOIN r ON r.topic = c.topic AND r."partition" = c."partition" AND r."timestamp" <= c.committed_at
      GROUP BY ALL),
l AS (SELECT h.*, count(r."offset") AS lag FROM h LEFT JOIN r ON r.topic = h.topic AND r."partition" = h."partition"
        AND r."offset" BETWEEN h.committed_offset AND h.head GROUP BY ALL)
SELECT group_id, topic, "partition", CAST(committed_at AS DATE) AS day, count(*) AS commits, max(lag) AS max_lag,
       arg_max(lag, (committed_at, committed_offset)) AS last_lag
FROM l GROUP BY group_id, topic, "partition", day

WITH d AS (SELECT DISTINCT * FROM bus_records WHERE topic = 'light-control-topic'),
c AS (
  SELECT "partition", committed_offset
  FROM (SELECT *, row_number() OVER (PARTITION BY "partition" ORDER BY committed_at DESC, committed_offset DESC) AS rn
        FROM offset_commits WHERE group_id = 'mqtt_bridge_group' AND topic = 'light-control-topic')
  WHERE rn = 1)
SELECT d.topic || ':' || d."partition" || ':' || d."offset" AS msg_id, d.topic, d."partition", d."offset",
       d."timestamp", d.key, d.value, d.device_id
FROM d LEFT JOIN c ON d."partition" = c."partition"
WHERE c.committed_offset IS NULL OR d."offset" >= c.committed_offset

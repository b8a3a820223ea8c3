WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM bus_records),
d AS (SELECT topic, retention_hours,
             TIMESTAMP '2024-03-31 00:00:00' - retention_hours * INTERVAL 1 HOUR AS cutoff
      FROM declared_topics)
SELECT d.topic, d.retention_hours, d.cutoff, count(r.topic) AS records,
       count(*) FILTER (WHERE r."timestamp" < d.cutoff) AS expired,
       min(r."timestamp") FILTER (WHERE r."timestamp" < d.cutoff) AS oldest_expired
FROM d LEFT JOIN r ON r.topic = d.topic
GROUP BY d.topic, d.retention_hours, d.cutoff

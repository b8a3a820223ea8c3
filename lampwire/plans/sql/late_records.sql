WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM bus_records),
w AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM d)
SELECT topic || ':' || "partition" || ':' || "offset" AS msg_id, topic, "partition", "offset", "timestamp",
       CAST(floor((epoch_us(prior_max) - epoch_us("timestamp")) / 1000) AS BIGINT) AS lateness_ms
FROM w
WHERE "timestamp" < prior_max

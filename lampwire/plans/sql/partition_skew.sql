WITH c AS (
  SELECT topic, "partition", count(*) AS n
  FROM (SELECT DISTINCT topic, "partition", "offset" FROM bus_records)
  GROUP BY topic, "partition")
SELECT topic, "partition", n,
       n / sum(n) OVER (PARTITION BY topic) AS share,
       n / (sum(n) OVER (PARTITION BY topic) / count(*) OVER (PARTITION BY topic)) AS ratio
FROM c

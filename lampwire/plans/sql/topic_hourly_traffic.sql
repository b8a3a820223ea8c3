WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM bus_records)
SELECT topic, date_trunc('hour', "timestamp") AS hour, count(*) AS records,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       coalesce(sum(strlen(value)), 0) AS bytes
FROM d
GROUP BY topic, date_trunc('hour', "timestamp")

SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS end_offset,
       count(*) AS n
FROM (SELECT DISTINCT topic, "partition", "offset" FROM bus_records)
GROUP BY topic, "partition"

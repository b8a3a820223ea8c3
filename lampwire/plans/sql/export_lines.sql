SELECT "partition", "offset", value
FROM (SELECT DISTINCT topic, "partition", "offset", value FROM bus_records WHERE topic = 'connect-test')
WHERE value IS NOT NULL

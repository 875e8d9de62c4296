-- The mean CPU load of each data node in each clock hour with a reading.
SELECT m.host.name AS host, date_trunc('hour', ts) AS hour_start, avg(cpu_pct) AS cpu
FROM metric_docs m
WHERE component = 'datanode' AND m.host.name IS NOT NULL AND ts IS NOT NULL AND cpu_pct IS NOT NULL
GROUP BY 1, 2

WITH readings AS (
    SELECT host.name AS node, ts, arg_max(cpu_pct, doc_id) AS cpu
    FROM metric_docs
    WHERE component = 'datanode' AND node IS NOT NULL AND ts IS NOT NULL AND cpu_pct IS NOT NULL
    GROUP BY 1, 2
),
runs AS (SELECT *, count(*) FILTER (cpu < 80) OVER (PARTITION BY node ORDER BY ts) AS run FROM readings)
SELECT node AS host, min(ts) AS episode_start, max(ts) AS episode_end,
       count(*) AS reading_count, avg(cpu) AS avg_cpu_pct, max(cpu) AS max_cpu_pct
FROM runs
WHERE cpu >= 80
GROUP BY node, run
HAVING count(*) >= 2

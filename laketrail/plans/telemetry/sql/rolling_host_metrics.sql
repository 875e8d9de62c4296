WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM metric_docs
    WHERE ts IS NOT NULL
)
SELECT host.name AS host, component, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS doc_count,
       avg(hadoop.application.allocated.mb) AS avg_allocated_mb,
       avg(hadoop.application.allocated.v_cores) AS avg_allocated_vcores,
       avg(cpu_pct) AS avg_cpu_pct,
       max(cpu_pct) AS max_cpu_pct
FROM windowed
GROUP BY 1, 2, 3

WITH runs(run_no, metrics, logs) AS (
    VALUES (1, 'metrics-hadoop.application-', NULL), (2, 'metrics-', 'logs-archive.'),
           (3, 'metrics-archive.', 'logs-'), (4, 'metrics-', 'logs-')
)
SELECT run_no, host, avg_allocated_mb, avg_allocated_vcores, log_count
FROM (
    SELECT run_no, host.name AS host,
           avg(hadoop.application.allocated.mb) AS avg_allocated_mb,
           avg(hadoop.application.allocated.v_cores) AS avg_allocated_vcores
    FROM runs JOIN metric_docs ON starts_with(index_name, metrics) GROUP BY 1, 2
)
LEFT JOIN (
    SELECT run_no, host.name AS host, count(*) AS log_count
    FROM runs JOIN log_docs ON starts_with(index_name, logs) GROUP BY 1, 2
) USING (run_no, host)

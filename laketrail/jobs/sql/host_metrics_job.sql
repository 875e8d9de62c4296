SELECT host, avg_allocated_mb, avg_allocated_vcores, log_count
FROM (
    SELECT host.name AS host,
           avg(hadoop.application.allocated.mb) AS avg_allocated_mb,
           avg(hadoop.application.allocated.v_cores) AS avg_allocated_vcores
    FROM metric_docs WHERE starts_with(index_name, 'metrics-hadoop.') GROUP BY 1
)
LEFT JOIN (
    SELECT host.name AS host, count(*) AS log_count
    FROM log_docs WHERE starts_with(index_name, 'logs-hadoop.') GROUP BY 1
) USING (host)

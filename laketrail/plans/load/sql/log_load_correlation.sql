WITH measured AS (
    SELECT host.name AS node, date_trunc('hour', ts) AS hour_start, avg(cpu_pct) AS cpu
    FROM metric_docs
    WHERE node IS NOT NULL AND ts IS NOT NULL AND cpu_pct IS NOT NULL
    GROUP BY 1, 2
),
hourly AS (
    SELECT node, hour_start, cpu, count(doc_id) AS logs,
           count(*) FILTER (upper(log_level) IN ('ERROR', 'FATAL')) AS errors
    FROM measured
    LEFT JOIN log_docs ON host.name = node AND date_trunc('hour', ts) = hour_start
    GROUP BY ALL
),
fitted AS (
    SELECT node AS host, count(*) AS hour_count, sum(logs)::BIGINT AS log_count,
           sum(errors)::BIGINT AS error_count, corr(logs, cpu) AS v, corr(errors, cpu) AS e
    FROM hourly
    GROUP BY 1
)
SELECT * EXCLUDE (v, e),
       CASE WHEN abs(v) < 1e-9 THEN 0 WHEN isfinite(v) THEN v END AS volume_correlation,
       CASE WHEN abs(e) < 1e-9 THEN 0 WHEN isfinite(e) THEN e END AS error_correlation
FROM fitted

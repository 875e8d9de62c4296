WITH activity AS (
    SELECT host, count(*) AS accesses, count(*) FILTER (allowed = 0) AS denials,
           count(DISTINCT user_name) AS users
    FROM audit_index GROUP BY 1
),
measured AS (
    SELECT host.name AS host, count(*) AS documents, avg(cpu_pct) AS avg_cpu_pct,
           avg(hadoop.application.allocated.mb) AS avg_allocated_mb
    FROM metric_docs GROUP BY 1
)
SELECT host, coalesce(accesses, 0) AS access_count, coalesce(denials, 0) AS denied_count,
       coalesce(users, 0) AS user_count, coalesce(documents, 0) AS metric_count,
       avg_cpu_pct, avg_allocated_mb
FROM activity
FULL JOIN measured USING (host)
WHERE host IS NOT NULL

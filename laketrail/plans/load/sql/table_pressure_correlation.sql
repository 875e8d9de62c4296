WITH measured AS (
    SELECT m.host.name AS host, date_trunc('hour', ts) AS hour_start,
           avg(cpu_pct) AS cpu, avg(memory_pct) AS memory
    FROM metric_docs m
    WHERE component = 'datanode' AND ts IS NOT NULL AND cpu_pct IS NOT NULL AND memory_pct IS NOT NULL
    GROUP BY 1, 2
),
hourly AS (
    SELECT db_name, table_name, host, date_trunc('hour', event_time) AS hour_start, count(*) AS accesses
    FROM audit_index
    WHERE db_name <> '' AND table_name <> ''
    GROUP BY ALL
),
frequent AS (
    SELECT db_name, table_name, host, sum(accesses)::BIGINT AS access_count
    FROM hourly JOIN measured USING (host, hour_start)
    GROUP BY ALL
    HAVING access_count >= 20
),
fitted AS (
    SELECT db_name, table_name, host, access_count, count(*) AS hour_count,
           corr(coalesce(accesses, 0), cpu) AS c, corr(coalesce(accesses, 0), memory) AS m
    FROM frequent
    JOIN measured USING (host)
    LEFT JOIN hourly USING (db_name, table_name, host, hour_start)
    GROUP BY ALL
)
SELECT * EXCLUDE (c, m),
       CASE WHEN abs(c) < 1e-9 THEN 0 WHEN isfinite(c) THEN c END AS cpu_correlation,
       CASE WHEN abs(m) < 1e-9 THEN 0 WHEN isfinite(m) THEN m END AS memory_correlation
FROM fitted

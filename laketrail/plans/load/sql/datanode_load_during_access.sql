WITH busy AS (
    SELECT host, date_trunc('hour', event_time) AS hour_start,
           count(*) AS access_count, count(DISTINCT (db_name, table_name)) AS table_count
    FROM audit_index
    WHERE db_name <> '' AND table_name <> '' AND event_time IS NOT NULL
    GROUP BY 1, 2
    QUALIFY 2 * access_count * count(*) OVER (PARTITION BY host)
        >= 3 * sum(access_count) OVER (PARTITION BY host)
)
SELECT host, hour_start, access_count, table_count, cpu AS avg_cpu_pct
FROM busy
JOIN ($datanode_hourly_load) USING (host, hour_start)
WHERE cpu >= 80

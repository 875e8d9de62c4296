WITH shares AS (
    SELECT app_id, db_name, table_name, count(*) / sum(count(*)) OVER (PARTITION BY app_id) AS part
    FROM audit_index
    WHERE db_name <> '' AND table_name <> '' AND allowed = 1
    GROUP BY 1, 2, 3
)
SELECT db_name, table_name,
       count(*) AS app_count,
       sum(coalesce(memory_seconds, 0) * coalesce(part, 1)) AS memory_seconds,
       sum(coalesce(vcore_seconds, 0) * coalesce(part, 1)) AS vcore_seconds
FROM app_runs
LEFT JOIN shares USING (app_id)
GROUP BY 1, 2

WITH written AS (
    SELECT db_name, table_name, max(event_time) AS last_write
    FROM audit_index
    WHERE allowed = 1 AND lower(access_type) IN ('write', 'update', 'create')
    GROUP BY ALL
)
SELECT t.db_name, t.table_name, t.last_write,
       count(*) OVER sources AS source_count,
       count(*) FILTER (s.last_write > t.last_write) OVER sources AS newer_count,
       source_db, source_table, s.last_write AS source_write
FROM ($table_lineage_edges) e
JOIN written t ON t.db_name = target_db AND t.table_name = target_table
LEFT JOIN written s ON s.db_name = source_db AND s.table_name = source_table
WINDOW sources AS (PARTITION BY target_db, target_table)
QUALIFY newer_count > 0
    AND row_number() OVER (sources ORDER BY s.last_write DESC NULLS LAST, source_db, source_table) = 1

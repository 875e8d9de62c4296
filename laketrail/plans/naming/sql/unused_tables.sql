SELECT db_name, table_name, location_count, last_used
FROM (
    SELECT db_name, table_name, count(*) AS location_count
    FROM ($mapping_normalise)
    WHERE db_name <> '' AND table_name <> ''
    GROUP BY ALL
)
LEFT JOIN (
    SELECT db_name, table_name, max(event_time) AS last_used
    FROM audit_index WHERE allowed = 1 GROUP BY ALL
) USING (db_name, table_name)
WHERE last_used IS NULL OR last_used < (SELECT max(event_time) - INTERVAL 168 HOUR FROM audit_index)

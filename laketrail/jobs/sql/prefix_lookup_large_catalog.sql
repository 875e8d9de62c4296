SELECT resource_path, event_count, path_key, db_name AS mapped_db, table_name AS mapped_table
FROM (
    SELECT resource_path, count(*) AS event_count
    FROM (SELECT resource_path FROM audit_index UNION ALL SELECT resource_path FROM audit_raw)
    WHERE resource_path IS NOT NULL
    GROUP BY 1
)
LEFT JOIN ($mapping_normalise) ON starts_with(resource_path, path_key)
QUALIFY row_number() OVER (PARTITION BY resource_path ORDER BY first_seq) = 1

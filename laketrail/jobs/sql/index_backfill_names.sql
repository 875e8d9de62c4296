WITH mapped AS (
    SELECT resource_path, db_name AS mapped_db, table_name AS mapped_table
    FROM (SELECT DISTINCT resource_path FROM audit_index)
    JOIN ($mapping_normalise) ON starts_with(resource_path, path_key)
    QUALIFY row_number() OVER (PARTITION BY resource_path ORDER BY first_seq) = 1
)
SELECT doc_id,
       coalesce(e.db_name, mapped_db) AS db_name,
       coalesce(e.table_name, mapped_table) AS table_name,
       (e.db_name IS NULL AND mapped_db IS NOT NULL)
           OR (e.table_name IS NULL AND mapped_table IS NOT NULL) AS changed
FROM audit_index e
LEFT JOIN mapped USING (resource_path)

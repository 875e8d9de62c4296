SELECT event_id, resource_path, path_key, mapped_db, mapped_table
FROM audit_raw
LEFT JOIN (
    SELECT * FROM ($raw_path_matches)
    QUALIFY row_number() OVER (PARTITION BY resource_path ORDER BY length(path_key) DESC) = 1
) USING (resource_path)

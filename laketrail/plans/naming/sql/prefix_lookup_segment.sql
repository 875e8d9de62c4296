SELECT event_id, resource_path, path_key, mapped_db, mapped_table
FROM audit_raw
LEFT JOIN (
    SELECT * FROM ($raw_path_matches)
    WHERE starts_with(resource_path || '/', path_key || '/')
    QUALIFY row_number() OVER (PARTITION BY resource_path ORDER BY first_seq) = 1
) USING (resource_path)

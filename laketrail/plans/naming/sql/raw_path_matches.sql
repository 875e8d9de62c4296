-- Every distinct path of the raw events with every location that it starts with.
SELECT resource_path, path_key, first_seq, db_name AS mapped_db, table_name AS mapped_table
FROM (SELECT DISTINCT resource_path FROM audit_raw)
JOIN ($mapping_normalise) ON starts_with(resource_path, path_key)

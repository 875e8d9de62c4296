WITH deciding AS (
    SELECT rtrim(table_path, '/') AS path_key, db_name, table_name, edit_id, dropped
    FROM mapping_edits
    WHERE path_key <> ''
    QUALIFY row_number() OVER (PARTITION BY path_key ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT path_key, db_name, table_name, edit_id AS last_edit_id FROM deciding WHERE NOT dropped
UNION ALL
SELECT path_key, db_name, table_name, NULL FROM ($mapping_normalise) ANTI JOIN deciding USING (path_key)

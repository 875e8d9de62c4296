WITH base AS ($mapping_normalise),
edits AS (
    SELECT rtrim(table_path, '/') AS path_key, * FROM mapping_edits WHERE rtrim(table_path, '/') <> ''
),
locations AS (
    SELECT path_key, first_seq, first_edit, db_name, table_name
    FROM base
    FULL JOIN (SELECT path_key, min(edit_id) AS first_edit FROM edits GROUP BY 1) USING (path_key)
),
states AS (
    SELECT m.resource_path, m.event_time, l.path_key, l.first_seq, l.first_edit,
           if(e.edit_id IS NULL, l.first_seq IS NOT NULL, NOT e.dropped) AS present,
           if(e.edit_id IS NULL, l.db_name, e.db_name) AS mapped_db,
           if(e.edit_id IS NULL, l.table_name, e.table_name) AS mapped_table
    FROM (SELECT DISTINCT resource_path, event_time FROM audit_raw) m
    JOIN locations l ON starts_with(m.resource_path, l.path_key)
    LEFT JOIN edits e ON e.path_key = l.path_key AND e.edited_at <= m.event_time
    QUALIFY row_number() OVER (
        PARTITION BY m.resource_path, m.event_time, l.path_key ORDER BY e.edited_at DESC, e.edit_id DESC
    ) = 1
),
winners AS (
    SELECT * FROM states
    WHERE present
    QUALIFY row_number() OVER (
        PARTITION BY resource_path, event_time ORDER BY first_seq NULLS LAST, first_edit
    ) = 1
)
SELECT r.event_id, r.event_time, r.resource_path, w.path_key, w.mapped_db, w.mapped_table
FROM audit_raw r
LEFT JOIN winners w
    ON w.resource_path = r.resource_path AND w.event_time IS NOT DISTINCT FROM r.event_time

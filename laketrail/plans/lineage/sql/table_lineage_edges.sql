WITH uses AS (
    SELECT app_id, db_name, table_name, lower(access_type) AS kind, max(event_time) AS last_time
    FROM audit_index
    WHERE db_name <> '' AND table_name <> '' AND allowed = 1
    GROUP BY ALL
)
SELECT r.db_name AS source_db, r.table_name AS source_table,
       w.db_name AS target_db, w.table_name AS target_table,
       count(DISTINCT app_id) AS app_count, max(w.last_time) AS last_write
FROM uses r
JOIN uses w USING (app_id)
WHERE r.kind IN ('read', 'select') AND w.kind IN ('write', 'update', 'create')
    AND (r.db_name <> w.db_name OR r.table_name <> w.table_name)
GROUP BY ALL

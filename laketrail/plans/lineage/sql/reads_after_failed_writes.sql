WITH granted AS (
    FROM audit_index WHERE db_name <> '' AND table_name <> '' AND allowed = 1 AND event_time IS NOT NULL
),
writes AS (
    SELECT db_name, table_name, event_time AS written_at, first(app_id ORDER BY doc_id DESC) AS writer_app_id
    FROM granted
    WHERE lower(access_type) IN ('write', 'update', 'create')
    GROUP BY ALL
)
SELECT doc_id, event_time, user_name, app_id, r.db_name, r.table_name, writer_app_id, written_at
FROM granted r
ASOF JOIN writes w ON r.db_name = w.db_name AND r.table_name = w.table_name AND event_time > written_at
WHERE lower(access_type) IN ('read', 'select') AND app_id IS DISTINCT FROM writer_app_id
    AND writer_app_id IN (SELECT app_id FROM app_runs WHERE final_status IN ('FAILED', 'KILLED'))

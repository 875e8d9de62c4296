WITH indexed AS (
    SELECT event_id, event_time, user_name, resource_path, db_name, table_name
    FROM audit_index
    WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY indexed_at DESC, doc_id DESC) = 1
),
landed AS (
    SELECT event_id, event_time, user_name, resource_path, db_name, table_name
    FROM ($enrich_events)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY landed_at DESC) = 1
)
SELECT *, if(event_id IN (SELECT event_id FROM indexed), 'updated', 'inserted') AS outcome FROM landed
UNION ALL
SELECT *, 'kept' FROM indexed ANTI JOIN landed USING (event_id)

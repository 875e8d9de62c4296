SELECT doc_id, event_id, event_time::DATE AS event_date, user_name, db_name, table_name,
       if(event_id IS NULL, 1, count(*) OVER (PARTITION BY event_id)) AS copies
FROM audit_index
QUALIFY event_id IS NULL
    OR row_number() OVER (PARTITION BY event_id ORDER BY indexed_at DESC, doc_id DESC) = 1

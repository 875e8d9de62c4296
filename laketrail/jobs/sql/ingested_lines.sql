-- Every non-blank audit line as an event, named by its own fields first and the mapping second.
WITH events AS (
    SELECT *, doc ->> 'resource_path' AS resource_path FROM ($audit_line_objects) WHERE NOT is_blank
)
SELECT file_path, line_no, doc,
       if(json_type(doc, 'id') IN ('BIGINT', 'UBIGINT'), try_cast(doc ->> 'id' AS BIGINT), NULL) AS event_id,
       doc ->> 'user' AS user_name,
       doc ->> 'service' AS service,
       resource_path,
       coalesce(doc ->> 'db_name', doc ->> 'database', doc ->> 'db', doc ->> 'dbname', k.db_name)
           AS db_name,
       coalesce(doc ->> 'table_name', doc ->> 'table', doc ->> 'tbl', doc ->> 'tablename', k.table_name)
           AS table_name
FROM events
LEFT JOIN ($mapping_normalise) k ON starts_with(resource_path, path_key)
QUALIFY row_number() OVER (PARTITION BY file_path, line_no ORDER BY first_seq) = 1

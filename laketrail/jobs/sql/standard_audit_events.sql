WITH events AS (
    SELECT * EXCLUDE (resource_path, db_name, table_name),
           coalesce(doc ->> 'resource_path', doc ->> '/resource/path') AS resource_path
    FROM ($ingested_lines)
    JOIN ($event_time_parse) USING (file_path, line_no)
)
SELECT event_id, event_time, user_name, service,
       doc ->> 'access' AS access_type,
       if(json_type(doc, 'result') IN ('BIGINT', 'UBIGINT'), try_cast(doc ->> 'result' AS INTEGER), NULL)
           AS allowed,
       doc ->> 'host' AS host,
       doc ->> 'client_ip' AS client_ip,
       doc ->> 'app_id' AS app_id,
       doc ->> 'request' AS request_text,
       resource_path,
       coalesce(doc ->> 'db_name', doc ->> 'database', doc ->> 'db', doc ->> 'dbname', k.db_name)
           AS db_name,
       coalesce(doc ->> 'table_name', doc ->> 'table', doc ->> 'tbl', doc ->> 'tablename', k.table_name)
           AS table_name
FROM events
LEFT JOIN ($mapping_normalise) k ON starts_with(resource_path, path_key)
QUALIFY row_number() OVER (PARTITION BY file_path, line_no ORDER BY first_seq) = 1

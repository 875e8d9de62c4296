WITH classed AS (
    SELECT *, CASE WHEN lower(access_type) IN ('read', 'select') THEN 'read'
                   WHEN lower(access_type) IN ('write', 'update', 'create', 'alter', 'drop') THEN 'write'
                   ELSE 'other' END AS kind
    FROM audit_index
)
SELECT user_name, db_name, table_name,
       count(*) FILTER (kind = 'read') AS read_count,
       count(*) FILTER (kind = 'write') AS write_count,
       count(*) FILTER (kind = 'other') AS other_count,
       count(*) FILTER (allowed = 0) AS denied_count,
       max(event_time) FILTER (kind = 'write' AND allowed = 1) AS last_write
FROM classed
GROUP BY ALL

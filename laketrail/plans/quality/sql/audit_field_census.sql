WITH fields AS (
    SELECT file_path, f.key AS field_name, f.type AS kind
    FROM ($audit_line_objects) l, json_each(l.doc) f
    QUALIFY row_number() OVER (PARTITION BY file_path, line_no, f.key ORDER BY f.id DESC) = 1
)
SELECT field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS line_count,
       count(DISTINCT file_path) AS file_count,
       min(file_path) AS first_file
FROM fields
GROUP BY ALL

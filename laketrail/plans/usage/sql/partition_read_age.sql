WITH reads AS (
    SELECT db_name, table_name,
           [try_cast(segment[4:] AS DATE) FOR segment IN string_split(resource_path, '/')
            IF regexp_full_match(segment, 'dt=[0-9]{4}-[0-9]{2}-[0-9]{2}')
               AND try_cast(segment[4:] AS DATE) >= DATE '0001-01-01'][1] AS partition_date,
           (event_time::DATE - partition_date)::INTEGER AS age
    FROM audit_index
    WHERE db_name <> '' AND table_name <> '' AND allowed = 1 AND lower(access_type) IN ('read', 'select')
)
SELECT db_name, table_name, count(*) AS read_count, count(DISTINCT partition_date) AS partition_count,
       list(age ORDER BY age)[(count(*) + 1) // 2] AS median_age,
       list(age ORDER BY age)[(95 * count(*) + 99) // 100] AS p95_age,
       max(age) AS max_age
FROM reads
WHERE age IS NOT NULL
GROUP BY 1, 2

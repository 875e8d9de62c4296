WITH events AS (
    SELECT *, if(regexp_matches(file_path, '(^|/)gateway-[^/]*\.json\z'),
                 doc ->> '/resource/path', doc ->> 'resource_path') AS path
    FROM ($audit_line_objects)
    WHERE doc IS NOT NULL
),
named AS (
    SELECT doc ->> 'host' AS host,
           coalesce(doc ->> 'db_name', doc ->> 'database', doc ->> 'db', doc ->> 'dbname', k.db_name) AS db_name
    FROM events
    LEFT JOIN ($mapping_normalise) k ON starts_with(path, path_key)
    QUALIFY row_number() OVER (PARTITION BY file_path, line_no ORDER BY first_seq) = 1
)
SELECT *, access_count / sum(access_count) OVER (PARTITION BY host) AS host_share,
       (SELECT avg(cpu_pct) FROM metric_docs m
        WHERE m.host.name = a.host AND starts_with(index_name, 'metrics-hadoop.')) AS avg_cpu_pct,
       (SELECT nullif(count(*), 0) FROM log_docs l
        WHERE l.host.name = a.host AND starts_with(index_name, 'logs-hadoop.')) AS log_count
FROM (SELECT host, db_name, count(*) AS access_count FROM named GROUP BY ALL) a

SELECT rtrim(table_path, '/') AS path_key,
       min(seq) AS first_seq,
       last(db_name ORDER BY seq) AS db_name,
       last(table_name ORDER BY seq) AS table_name,
       count(*) AS row_count
FROM table_mapping
WHERE rtrim(table_path, '/') <> ''
GROUP BY 1

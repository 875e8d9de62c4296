WITH records AS ($mapping_file_records),
headers AS (SELECT file_path, [lower(f) FOR f IN fields] AS header FROM records WHERE is_header)
SELECT file_path, line_no,
       nullif(fields[list_position(header, 'table_path')], '') AS table_path,
       nullif(fields[list_position(header, 'db_name')], '') AS db_name,
       nullif(fields[list_position(header, 'table_name')], '') AS table_name
FROM records
JOIN headers USING (file_path)
WHERE NOT is_header AND line_text <> '' AND list_has_all(header, ['table_path', 'db_name', 'table_name'])

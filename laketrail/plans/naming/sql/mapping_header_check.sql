WITH files AS (
    SELECT file_path,
           any_value([lower(f) FOR f IN fields]) FILTER (is_header) AS header,
           count(*) FILTER (NOT is_header AND line_text <> '') AS data_lines
    FROM ($mapping_file_records)
    GROUP BY 1
),
checked AS (
    SELECT *, [c FOR c IN ['db_name', 'table_name', 'table_path'] IF NOT list_contains(header, c)] AS lacks
    FROM files
)
SELECT file_path,
       len(lacks) = 0 AS accepted,
       coalesce(array_to_string(lacks, ', '), '') AS missing_columns,
       data_lines
FROM checked

-- Each line of the handed-in mapping files, split into unquoted fields.
SELECT file_path, line_no, line_text,
       line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
       [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM mapping_files

SELECT file_path,
       count(*) AS line_count,
       count(*) FILTER (is_blank) AS blank_count,
       count(doc) AS accepted_count,
       count(*) FILTER (NOT is_blank AND doc IS NULL) AS quarantined_count,
       min(line_no) FILTER (NOT is_blank AND doc IS NULL) AS first_bad_line
FROM ($audit_line_objects)
GROUP BY 1

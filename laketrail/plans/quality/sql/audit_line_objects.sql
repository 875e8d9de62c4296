-- Every audit line with its JSON object, which is null for a blank or broken line.
SELECT file_path, line_no,
       regexp_full_match(line_text, '[[:space:]]*') AS is_blank,
       CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') THEN line_text END AS doc
FROM audit_lines

-- The raw events, each with its earliest matching location.
SELECT *
FROM audit_raw
LEFT JOIN (
    SELECT * FROM ($raw_path_matches)
    QUALIFY row_number() OVER (PARTITION BY resource_path ORDER BY first_seq) = 1
) USING (resource_path)

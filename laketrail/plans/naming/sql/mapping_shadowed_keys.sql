WITH locations AS ($mapping_normalise)
SELECT k.path_key,
       w.path_key AS winning_key,
       starts_with(k.path_key, w.path_key || '/') AS at_boundary,
       k.db_name IS NOT DISTINCT FROM w.db_name
           AND k.table_name IS NOT DISTINCT FROM w.table_name AS same_names
FROM locations k
JOIN locations w ON starts_with(k.path_key, w.path_key) AND w.first_seq < k.first_seq
QUALIFY row_number() OVER (PARTITION BY k.path_key ORDER BY w.first_seq) = 1

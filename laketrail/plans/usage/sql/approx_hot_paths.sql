SELECT rtrim(resource_path, '/') AS hot_path,
       count(*) AS approx_count,
       (sum(count(*)) OVER ())::BIGINT AS total_count
FROM audit_index
WHERE hot_path <> ''
GROUP BY 1
QUALIFY approx_count * 1000 >= total_count

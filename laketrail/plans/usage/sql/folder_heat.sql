WITH cuts AS (
    SELECT user_name, allowed, segments, unnest(range(1, len(segments))) AS cut
    FROM (SELECT *, string_split(resource_path, '/') AS segments FROM audit_index)
)
SELECT array_to_string(segments[1:cut], '/') AS folder,
       len([s FOR s IN segments[1:cut] IF s <> ''])::INTEGER AS depth,
       count(*) AS access_count,
       count(*) FILTER (allowed = 0) AS denied_count,
       count(DISTINCT user_name) AS user_count
FROM cuts
WHERE segments[cut] <> ''
GROUP BY 1, 2

-- The raw events whose path no location covers, each with the folder that would have to be mapped.
WITH unmapped AS (
    SELECT *,
           string_split(resource_path, '/') AS segments,
           list_position([contains(s, '=') OR ends_with(s, '.parquet') FOR s IN segments], true) AS cut
    FROM ($raw_events_mapped)
    WHERE resource_path IS NOT NULL AND path_key IS NULL
)
SELECT *, rtrim(coalesce(array_to_string(segments[1:coalesce(cut - 1, len(segments))], '/'), ''), '/')
              AS folder
FROM unmapped

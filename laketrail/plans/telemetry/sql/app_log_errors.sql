WITH mentions AS (
    SELECT unnest(list_distinct(regexp_extract_all(message, 'application_[0-9]+_[0-9]+'))) AS app_id,
           ts, upper(log_level) IN ('ERROR', 'FATAL') AS failed
    FROM log_docs
)
SELECT m.app_id,
       count(*) AS log_count,
       count(*) FILTER (failed) AS error_count,
       min(ts) FILTER (failed) AS first_error_at,
       a.app_id IS NOT NULL AS listed,
       a.user_name, a.final_status
FROM mentions m
LEFT JOIN app_runs a ON a.app_id = m.app_id
GROUP BY ALL

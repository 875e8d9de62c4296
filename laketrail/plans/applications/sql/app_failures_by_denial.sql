WITH finished AS (
    SELECT *,
           EXISTS (SELECT 1 FROM audit_index e WHERE e.app_id = a.app_id AND allowed = 0) AS was_denied,
           final_status IN ('FAILED', 'KILLED') AS failed
    FROM app_runs a
    WHERE finished_at IS NOT NULL
)
SELECT queue_name, was_denied,
       count(*) AS app_count,
       count(*) FILTER (failed) AS failed_count,
       failed_count / app_count AS failure_rate,
       coalesce(sum(memory_seconds) FILTER (failed), 0)::BIGINT AS lost_memory_seconds
FROM finished
GROUP BY 1, 2

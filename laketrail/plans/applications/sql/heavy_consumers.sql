SELECT t.user_name,
       sum(accesses)::BIGINT AS access_count,
       count(*) AS app_count,
       sum(coalesce(a.memory_seconds, 0))::BIGINT AS memory_seconds,
       sum(coalesce(a.vcore_seconds, 0))::BIGINT AS vcore_seconds,
       rank() OVER (ORDER BY sum(coalesce(a.memory_seconds, 0)) DESC) AS memory_rank
FROM (SELECT user_name, app_id, count(*) AS accesses FROM audit_index GROUP BY ALL) t
JOIN app_runs a USING (app_id)
GROUP BY 1

SELECT e.doc_id, e.db_name, e.table_name, e.event_time,
       count(a.app_id) AS running_apps,
       count(*) FILTER (a.user_name = e.user_name) AS own_apps
FROM audit_index e
LEFT JOIN app_runs a
    ON a.started_at <= e.event_time AND coalesce(a.finished_at, 'infinity') > e.event_time
WHERE e.event_time IS NOT NULL AND coalesce(e.db_name, e.table_name) IS NOT NULL
GROUP BY ALL

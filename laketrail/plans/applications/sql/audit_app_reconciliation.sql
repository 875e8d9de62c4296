SELECT coalesce(e.app_id, a.app_id) AS app_id,
       CASE WHEN e.doc_id IS NULL THEN 'no_events'
            WHEN a.app_id IS NULL THEN 'unknown_app'
            WHEN event_time IS NULL THEN 'no_time'
            WHEN event_time < started_at OR event_time >= finished_at THEN 'outside_run'
            WHEN e.user_name <> a.user_name THEN 'other_user'
            ELSE 'ok' END AS finding,
       count(doc_id) AS event_count,
       min(doc_id) AS first_doc_id
FROM (SELECT * FROM audit_index WHERE app_id IS NOT NULL) e
FULL JOIN app_runs a ON a.app_id = e.app_id
GROUP BY 1, 2

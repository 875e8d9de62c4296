WITH accesses AS (
    SELECT incident_id, e.*
    FROM incidents i
    JOIN audit_index e ON event_time >= opened_at AND event_time < coalesce(closed_at, 'infinity')
    WHERE (i.db_name IS NULL OR i.db_name = e.db_name) AND (i.table_name IS NULL OR i.table_name = e.table_name)
),
entries AS (
    SELECT incident_id, event_time AS entry_time, 'access' AS kind, doc_id::VARCHAR AS source_id, user_name, host
    FROM accesses
    UNION ALL
    SELECT DISTINCT incident_id, started_at, 'app_start', app_id, r.user_name, NULL
    FROM accesses
    JOIN app_runs r USING (app_id)
    UNION ALL
    SELECT incident_id, ts, 'error', doc_id::VARCHAR, NULL, served.host
    FROM (SELECT DISTINCT incident_id, host FROM accesses) served
    JOIN incidents USING (incident_id)
    JOIN log_docs l ON l.host.name = served.host
    WHERE lower(log_level) IN ('error', 'fatal') AND ts >= opened_at AND ts < coalesce(closed_at, 'infinity')
)
SELECT incident_id,
       row_number() OVER (PARTITION BY incident_id ORDER BY entry_time, kind, source_id) AS entry_no,
       entry_time, kind, source_id, user_name, host
FROM entries

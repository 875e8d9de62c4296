WITH in_scope AS (
    SELECT incident_id, user_name, event_time, allowed, event_time < opened_at AS earlier,
           event_time >= opened_at AND event_time < coalesce(closed_at, 'infinity') AS during
    FROM incidents i
    JOIN audit_index e ON (i.db_name IS NULL OR i.db_name = e.db_name)
        AND (i.table_name IS NULL OR i.table_name = e.table_name)
    WHERE event_time IS NOT NULL
)
SELECT incident_id, user_name,
       count(*) FILTER (during) AS event_count,
       count(*) FILTER (during AND allowed = 0) AS denied_count,
       min(event_time) FILTER (during) AS first_event,
       max(event_time) FILTER (during) AS last_event,
       bool_or(earlier) AS seen_before
FROM in_scope
GROUP BY ALL
HAVING event_count > 0

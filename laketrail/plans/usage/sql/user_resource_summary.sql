SELECT user_name, db_name, table_name,
       count(*) AS access_count, min(event_time) AS first_event, max(event_time) AS last_event
FROM audit_index
GROUP BY ALL

SELECT event_time::DATE AS event_date, user_name, db_name, table_name,
       count(*) AS access_count, min(event_time) AS first_event, max(event_time) AS last_event,
       count(*) FILTER (event_time IS NULL OR today - event_time::DATE < 7) AS stored_count
FROM audit_index, (SELECT max(indexed_at)::DATE AS today FROM audit_index)
GROUP BY 1, 2, 3, 4

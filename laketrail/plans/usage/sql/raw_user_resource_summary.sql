SELECT user_name, db_name, table_name,
       count(*) AS access_count, min(access_time) AS first_event, max(access_time) AS last_event
FROM ($enrich_events)
GROUP BY ALL

SELECT folder,
       count(*) AS event_count,
       count(DISTINCT resource_path) AS path_count,
       count(DISTINCT user_name) AS user_count,
       max(event_time) AS last_event
FROM ($unmapped_events)
GROUP BY 1

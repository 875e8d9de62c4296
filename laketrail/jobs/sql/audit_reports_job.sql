SELECT 'user_resource_summary' AS report, * RENAME (access_count AS event_count)
FROM ($user_resource_summary)
UNION ALL BY NAME
SELECT 'top_users' AS report, user_name, total_events AS event_count FROM ($top_users)
UNION ALL BY NAME
SELECT 'resource_access_frequency' AS report, * RENAME (access_count AS event_count)
FROM ($resource_access_frequency)

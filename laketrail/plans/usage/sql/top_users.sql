SELECT user_name, count(*) AS total_events
FROM audit_index
GROUP BY 1
ORDER BY total_events DESC, user_name NULLS LAST
LIMIT 10

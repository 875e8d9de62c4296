WITH placed AS (
    SELECT user_name, l.host, l.hour_start, l.host IS NOT NULL AS overloaded,
           count(*) OVER (PARTITION BY l.host, l.hour_start) AS everyone
    FROM audit_index e
    LEFT JOIN ($datanode_hourly_load) l
        ON l.host = e.host AND l.hour_start = date_trunc('hour', e.event_time) AND l.cpu >= 80
)
SELECT user_name,
       count(*) AS event_count,
       count(*) FILTER (overloaded) AS overloaded_events,
       count(DISTINCT (host, hour_start)) FILTER (overloaded) AS overloaded_hours,
       sum(1 / everyone) FILTER (overloaded) AS attributed_hours
FROM placed
GROUP BY 1
HAVING overloaded_events > 0

WITH hourly AS (
    SELECT db_name, date_trunc('hour', event_time) AS hour_start,
           count(*) AS event_count,
           count(*) FILTER (allowed = 0) AS denied_count,
           count(DISTINCT user_name) AS user_count
    FROM audit_index
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
SELECT h.*, h.event_count - coalesce(p.event_count, 0) AS count_change
FROM hourly h
LEFT JOIN hourly p
    ON p.db_name IS NOT DISTINCT FROM h.db_name AND p.hour_start = h.hour_start - INTERVAL 1 HOUR

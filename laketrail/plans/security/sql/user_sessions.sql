WITH marked AS (
    SELECT *, lag(event_time) OVER (PARTITION BY user_name ORDER BY event_time) AS earlier
    FROM audit_index
    WHERE user_name IS NOT NULL AND event_time IS NOT NULL
),
assigned AS (
    SELECT *, max(if(event_time <= earlier + INTERVAL 30 MINUTE, NULL, event_time))
                  OVER (PARTITION BY user_name ORDER BY event_time) AS session_start
    FROM marked
)
SELECT user_name, session_start,
       max(event_time) AS session_end,
       count(*) AS event_count,
       count(*) FILTER (allowed = 0) AS denied_count,
       count(DISTINCT (db_name, table_name)) FILTER (db_name <> '' AND table_name <> '') AS table_count
FROM assigned
GROUP BY ALL

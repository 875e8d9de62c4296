WITH sized AS (
    SELECT user_name, event_time, count(*) OVER (
        PARTITION BY user_name ORDER BY epoch_us(event_time) RANGE 599999999 PRECEDING
    ) AS burst
    FROM (SELECT DISTINCT user_name, event_id, event_time FROM audit_index WHERE allowed = 0)
    WHERE user_name IS NOT NULL AND event_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT user_name, event_time::DATE AS event_date,
       max(burst) AS peak_denials,
       first(event_time ORDER BY burst DESC, event_time) AS peak_at,
       count(*) AS day_denials
FROM sized
GROUP BY ALL
HAVING peak_denials >= 5

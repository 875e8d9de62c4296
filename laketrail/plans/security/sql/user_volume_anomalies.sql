WITH daily AS (
    SELECT user_name, event_time::DATE AS event_date, count(DISTINCT event_id) AS event_count
    FROM audit_index
    WHERE user_name IS NOT NULL AND event_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
),
centred AS (
    SELECT *, median(event_count) OVER (PARTITION BY user_name) AS median_count
    FROM daily
    QUALIFY count(*) OVER (PARTITION BY user_name) >= 5
)
SELECT *, median(abs(event_count - median_count)) OVER (PARTITION BY user_name) AS median_deviation
FROM centred
QUALIFY event_count > median_count + 5 * greatest(median_deviation, 1)

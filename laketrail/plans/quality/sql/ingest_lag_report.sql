WITH delays AS (
    SELECT service, indexed_at::DATE AS index_date,
           floor((epoch_us(indexed_at) - epoch_us(event_time)) / 1e6)::BIGINT AS delay
    FROM audit_index
    WHERE event_time IS NOT NULL
)
SELECT service, index_date,
       count(*) AS event_count,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_lag,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_lag,
       max(delay) AS max_lag,
       count(*) FILTER (delay > 3600) AS late_count,
       count(*) FILTER (delay < 0) AS early_count
FROM delays
GROUP BY 1, 2

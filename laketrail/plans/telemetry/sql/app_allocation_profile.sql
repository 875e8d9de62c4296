WITH polls AS (
    SELECT hadoop.application.id AS app_id, ts, arg_max(hadoop.application.allocated.mb, doc_id) AS mb
    FROM metric_docs
    WHERE app_id IS NOT NULL AND ts IS NOT NULL AND hadoop.application.allocated.mb >= 0
    GROUP BY 1, 2
),
held AS (
    SELECT *, epoch_us(lead(ts) OVER (PARTITION BY app_id ORDER BY ts)) - epoch_us(ts) AS micros FROM polls
)
SELECT app_id,
       count(*) AS poll_count,
       min(ts) AS first_poll,
       max(ts) AS last_poll,
       max(mb) AS peak_mb,
       arg_max(mb, ts) AS last_mb,
       sum(mb::HUGEINT * micros) / sum(micros) AS weighted_avg_mb
FROM held
GROUP BY 1

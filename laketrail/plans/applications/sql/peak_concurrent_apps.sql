WITH runs AS (SELECT * FROM app_runs WHERE finished_at IS NULL OR finished_at > started_at),
instants AS (
    SELECT queue_name, started_at AS instant FROM runs
    UNION SELECT queue_name, started_at::DATE::TIMESTAMP FROM runs
),
counted AS (
    SELECT i.queue_name, instant,
           count(app_id) AS running, count(*) FILTER (started_at = instant) AS started
    FROM instants i
    LEFT JOIN runs r ON r.queue_name IS NOT DISTINCT FROM i.queue_name
        AND started_at <= instant AND coalesce(finished_at, 'infinity') > instant
    GROUP BY ALL
)
SELECT queue_name, instant::DATE AS run_date,
       sum(started)::BIGINT AS started_count,
       max(running) AS peak_running,
       first(instant ORDER BY running DESC, instant) AS peak_at
FROM counted
GROUP BY ALL

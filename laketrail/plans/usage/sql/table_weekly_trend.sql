WITH aged AS (
    SELECT *, (SELECT max(event_time)::DATE FROM audit_index) - event_time::DATE AS age FROM audit_index
),
weekly AS (
    SELECT db_name, table_name,
           count(*) FILTER (age < 7) AS week_count, count(*) FILTER (age >= 7) AS prior_count
    FROM aged
    WHERE db_name <> '' AND table_name <> '' AND age < 14
    GROUP BY ALL
)
SELECT *,
       (week_count - prior_count) / nullif(prior_count, 0) AS growth,
       rank() OVER (ORDER BY week_count DESC) AS week_rank,
       rank() OVER (ORDER BY prior_count DESC) AS prior_rank
FROM weekly

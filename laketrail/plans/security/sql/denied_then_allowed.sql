WITH runs AS (
    SELECT *, sum(allowed) OVER (
        PARTITION BY user_name, db_name, table_name ORDER BY event_time DESC, doc_id DESC
    ) AS run
    FROM audit_index
    WHERE db_name <> '' AND table_name <> '' AND user_name IS NOT NULL
        AND event_time IS NOT NULL AND allowed IN (0, 1)
)
SELECT g.doc_id, user_name, db_name, table_name, g.event_time,
       count(*) AS denial_streak, min(d.event_time) AS first_denied_at
FROM runs g
JOIN runs d USING (user_name, db_name, table_name, run)
WHERE g.allowed = 1 AND d.allowed = 0
GROUP BY ALL
HAVING max(d.event_time) >= g.event_time - INTERVAL 1 HOUR

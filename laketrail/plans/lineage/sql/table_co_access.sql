WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY db_name, table_name) AS apps
    FROM (
        SELECT DISTINCT app_id, db_name, table_name
        FROM audit_index
        WHERE db_name <> '' AND table_name <> '' AND allowed = 1 AND app_id IS NOT NULL
    )
)
SELECT a.db_name AS db_a, a.table_name AS table_a, b.db_name AS db_b, b.table_name AS table_b,
       count(*) AS shared_apps, count(*) / (max(a.apps + b.apps) - count(*)) AS jaccard
FROM uses a
JOIN uses b USING (app_id)
WHERE (a.db_name, a.table_name) < (b.db_name, b.table_name)
GROUP BY 1, 2, 3, 4
HAVING count(*) >= 2

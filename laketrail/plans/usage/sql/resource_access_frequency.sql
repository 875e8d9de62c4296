SELECT db_name, table_name, count(*) AS access_count
FROM audit_index
GROUP BY ALL
ORDER BY access_count DESC

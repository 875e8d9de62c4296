SELECT CASE grouping(db_name, table_name) WHEN 0 THEN 'table' WHEN 1 THEN 'database' ELSE 'total' END
           AS grain,
       db_name, table_name,
       count(*) AS row_count,
       count(*) FILTER (allowed = 0) AS denied_count,
       count(DISTINCT event_id) AS event_count,
       count(DISTINCT user_name) AS user_count
FROM audit_index
GROUP BY ROLLUP (db_name, table_name)

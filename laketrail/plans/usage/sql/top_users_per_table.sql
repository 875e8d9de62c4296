SELECT db_name, table_name,
       (row_number() OVER (PARTITION BY db_name, table_name ORDER BY count(*) DESC, user_name))::INTEGER
           AS user_rank,
       user_name,
       count(*) AS access_count,
       count(*) / sum(count(*)) OVER (PARTITION BY db_name, table_name) AS access_share
FROM audit_index
WHERE db_name <> '' AND table_name <> '' AND user_name IS NOT NULL
GROUP BY db_name, table_name, user_name
QUALIFY user_rank <= 3

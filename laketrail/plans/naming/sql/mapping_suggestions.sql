WITH votes AS (
    SELECT folder AS table_path,
           coalesce(db_name, db, dbname) AS own_db,
           coalesce(table_name, tbl, tablename) AS own_table,
           count(*) AS agreeing_events
    FROM ($unmapped_events)
    WHERE folder <> '' AND own_db <> '' AND own_table <> ''
    GROUP BY ALL
)
SELECT table_path, own_db AS db_name, own_table AS table_name, agreeing_events,
       (sum(agreeing_events) OVER (PARTITION BY table_path))::BIGINT AS naming_events
FROM votes
QUALIFY row_number() OVER (PARTITION BY table_path ORDER BY agreeing_events DESC, own_db, own_table) = 1
    AND agreeing_events >= 3

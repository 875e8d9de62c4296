SELECT coalesce(db_name, db, dbname) AS own_db,
       coalesce(table_name, tbl, tablename) AS own_table,
       mapped_db, mapped_table,
       count(*) AS event_count,
       max(event_time) AS last_event
FROM ($raw_events_mapped)
WHERE own_db <> mapped_db OR own_table <> mapped_table
GROUP BY ALL

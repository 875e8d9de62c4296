SELECT event_id, event_time, user_name, service, access_type, allowed, host, client_ip, app_id,
       request_text, access_time, resource_path, resource, landed_at,
       coalesce(db_name, db, dbname, mapped_db) AS db_name,
       coalesce(table_name, tbl, tablename, mapped_table) AS table_name
FROM ($raw_events_mapped)

SELECT event_id, resource_path, path_key, mapped_db, mapped_table
FROM ($raw_events_mapped)

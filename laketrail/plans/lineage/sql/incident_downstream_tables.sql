WITH RECURSIVE edges AS MATERIALIZED ($table_lineage_edges),
reached(incident_id, db_name, table_name, hops) USING KEY (incident_id, db_name, table_name) AS (
    SELECT incident_id, db_name, table_name, 0 FROM incidents WHERE db_name <> '' AND table_name <> ''
    UNION ALL
    SELECT DISTINCT r.incident_id, target_db, target_table, r.hops + 1
    FROM reached r
    JOIN edges ON source_db = r.db_name AND source_table = r.table_name
    ANTI JOIN recurring.reached k
        ON k.incident_id = r.incident_id AND k.db_name = target_db AND k.table_name = target_table
)
SELECT * FROM reached

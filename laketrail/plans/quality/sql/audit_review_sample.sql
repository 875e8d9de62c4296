SELECT doc_id, db_name, allowed, user_name, table_name, event_time,
       count(*) OVER stratum / least(20, count(*) OVER stratum) AS weight
FROM audit_index
WINDOW stratum AS (PARTITION BY db_name, allowed)
QUALIFY row_number() OVER (PARTITION BY db_name, allowed ORDER BY sha256('review:' || doc_id)) <= 20

WITH latest AS (SELECT max(event_time) AS moment FROM audit_index),
holdings AS ($grant_holdings),
permissions AS (
    SELECT grant_id, unnest(list_distinct(list_transform(access_types, lambda kind: lower(kind)))) AS access_type,
           user_name, group_name, db_name, table_name, moment
    FROM grants, latest
    WHERE moment >= coalesce(valid_from, '-infinity') AND moment < coalesce(valid_to, 'infinity')
),
uses AS (
    SELECT DISTINCT grant_id, lower(e.access_type) AS access_type, true AS is_used
    FROM holdings h
    JOIN audit_index e ON e.user_name = holder
    WHERE allowed = 1 AND event_time >= held_from AND event_time < held_to
        AND h.db_name IN ('*', e.db_name) AND h.table_name IN ('*', e.table_name)
)
SELECT p.* EXCLUDE (moment),
       (SELECT count(DISTINCT holder) FROM holdings h
        WHERE h.grant_id = p.grant_id AND moment >= held_from AND moment < held_to) AS holder_count,
       count(is_used) OVER (PARTITION BY grant_id) = 0 AS whole_grant
FROM permissions p
LEFT JOIN uses USING (grant_id, access_type)
QUALIFY is_used IS NULL

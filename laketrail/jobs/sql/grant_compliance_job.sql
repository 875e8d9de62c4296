WITH judged AS (
    SELECT doc_id, event_time, user_name, access_type, e.db_name, e.table_name, allowed,
           min(grant_id) FILTER (fits AND event_time >= held_from AND event_time < held_to) AS covering,
           min(grant_id) FILTER (fits) AS fitting
    FROM audit_index e
    LEFT JOIN ($grant_holdings) h ON holder = user_name,
    LATERAL (SELECT list_contains(rights, lower(access_type))
                    AND h.db_name IN ('*', e.db_name) AND h.table_name IN ('*', e.table_name) AS fits)
    WHERE event_time IS NOT NULL AND user_name <> '' AND access_type <> ''
        AND e.db_name <> '' AND e.table_name <> ''
    GROUP BY ALL
)
SELECT doc_id, event_time, user_name, access_type, db_name, table_name,
       CASE WHEN allowed = 0 THEN 'denied_despite_grant'
            WHEN fitting IS NULL THEN 'no_grant'
            ELSE 'outside_period' END AS finding,
       coalesce(covering, fitting) AS grant_id
FROM judged
WHERE allowed = if(covering IS NULL, 1, 0)

WITH latest AS (SELECT max(event_time) AS moment FROM audit_index),
mapped AS (
    SELECT db_name, table_name, first(owner_team ORDER BY seq DESC) AS owner_team
    FROM table_mapping
    WHERE db_name <> '' AND table_name <> ''
    GROUP BY ALL
),
lists AS (
    SELECT t.db_name, t.table_name, holder AS user_name, owner_team,
           count(DISTINCT grant_id) AS grant_count,
           array_to_string(list_sort(list_distinct(flatten(list(h.rights)))), ',') AS rights
    FROM mapped t, ($grant_holdings) h, latest
    WHERE moment >= held_from AND moment < held_to AND len(h.rights) > 0
        AND h.db_name IN ('*', t.db_name) AND h.table_name IN ('*', t.table_name)
    GROUP BY 1, 2, 3, 4
)
SELECT *
FROM lists
LEFT JOIN (
    SELECT db_name, table_name, user_name, max(event_time) AS last_used
    FROM audit_index
    WHERE allowed = 1
    GROUP BY ALL
) USING (db_name, table_name, user_name)

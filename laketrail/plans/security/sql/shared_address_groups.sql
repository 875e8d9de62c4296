WITH RECURSIVE logins AS MATERIALIZED (
    SELECT DISTINCT user_name, nullif(client_ip, '') AS address FROM audit_index WHERE user_name <> ''
),
linked(user_name, other) AS (
    SELECT user_name, user_name FROM logins
    UNION
    SELECT l.user_name, b.user_name
    FROM linked l
    JOIN logins a ON a.user_name = l.other
    JOIN logins b ON b.address = a.address
)
SELECT user_name, min(other) AS group_id, count(*) AS group_size
FROM linked
GROUP BY 1

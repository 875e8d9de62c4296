WITH spellings AS (
    SELECT lower(trim(split_part(user_name, '@', 1), ' ')) AS account, user_name, count(*) AS event_count
    FROM audit_index
    WHERE account <> ''
    GROUP BY ALL
)
SELECT *,
       count(*) OVER (PARTITION BY account) AS spelling_count,
       (sum(event_count) OVER (PARTITION BY account))::BIGINT AS account_events
FROM spellings
QUALIFY spelling_count > 1

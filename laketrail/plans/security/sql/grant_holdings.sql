-- Every grant with each user who may hold it, and the period in which they do; it may be empty.
SELECT grant_id, db_name, table_name, holder,
       list_distinct(list_transform(access_types, lambda kind: lower(kind))) AS rights,
       coalesce(greatest(valid_from, member_from), '-infinity') AS held_from,
       coalesce(least(valid_to, member_to), 'infinity') AS held_to
FROM (
    SELECT *, user_name AS holder, NULL AS member_from, NULL AS member_to FROM grants
    UNION ALL
    SELECT g.*, m.user_name, m.valid_from, m.valid_to FROM grants g JOIN group_members m USING (group_name)
)
WHERE holder IS NOT NULL

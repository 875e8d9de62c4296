WITH RECURSIVE edges AS MATERIALIZED (
    SELECT [source_db, source_table] AS feeder, [target_db, target_table] AS fed,
           count(*) OVER (PARTITION BY target_db, target_table) AS feeders
    FROM ($table_lineage_edges)
),
nodes AS MATERIALIZED (
    SELECT node, sum(feeds)::BIGINT AS fed_tables, min(feeds) = 1 AS unfed, count(*) OVER () AS n
    FROM (SELECT feeder AS node, 1 AS feeds FROM edges UNION ALL SELECT fed, 0 FROM edges)
    GROUP BY 1
),
scores(iteration, node, unfed, score) AS (
    SELECT 0, node, unfed, 1 / n FROM nodes
    UNION ALL
    SELECT s.iteration + 1, s.node, s.unfed,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(s.unfed, s.score, 0)) OVER () / n)
    FROM scores s
    JOIN nodes USING (node)
    LEFT JOIN (
        SELECT feeder, sum(score / feeders) AS received FROM scores JOIN edges ON fed = node GROUP BY 1
    ) ON feeder = s.node
    WHERE s.iteration < 20
)
SELECT node[1] AS db_name, node[2] AS table_name, fed_tables, score AS importance
FROM scores
JOIN nodes USING (node)
WHERE iteration = 20

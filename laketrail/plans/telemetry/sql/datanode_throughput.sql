WITH readings AS (
    SELECT host.name AS node, ts, arg_max(hadoop.datanode, doc_id) AS counters
    FROM metric_docs
    WHERE node IS NOT NULL AND ts IS NOT NULL
        AND hadoop.datanode.bytes_read IS NOT NULL AND hadoop.datanode.bytes_written IS NOT NULL
    GROUP BY 1, 2
),
steps AS (
    SELECT *, counters.bytes_read < earlier.bytes_read
              OR counters.bytes_written < earlier.bytes_written AS restarted
    FROM (SELECT *, lag(counters) OVER (PARTITION BY node ORDER BY ts) AS earlier FROM readings)
    WHERE earlier IS NOT NULL
)
SELECT node AS host, date_trunc('hour', ts) AS hour_start,
       sum(counters.bytes_read - if(restarted, 0, earlier.bytes_read))::BIGINT AS bytes_read,
       sum(counters.bytes_written - if(restarted, 0, earlier.bytes_written))::BIGINT AS bytes_written,
       count(*) AS step_count,
       count(*) FILTER (restarted) AS restart_count
FROM steps
GROUP BY 1, 2

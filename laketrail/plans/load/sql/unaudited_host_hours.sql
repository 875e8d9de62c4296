WITH readings AS (
    SELECT lower(host.name) AS node, ts, arg_max(hadoop.datanode, doc_id) AS counters
    FROM metric_docs
    WHERE node IS NOT NULL AND ts IS NOT NULL
        AND hadoop.datanode.bytes_read IS NOT NULL AND hadoop.datanode.bytes_written IS NOT NULL
    GROUP BY 1, 2
),
steps AS (
    SELECT node, since, ts,
           counters.bytes_read < earlier.bytes_read OR counters.bytes_written < earlier.bytes_written AS restarted,
           counters.bytes_read - if(restarted, 0, earlier.bytes_read) AS bytes_read,
           counters.bytes_written - if(restarted, 0, earlier.bytes_written) AS bytes_written
    FROM (
        SELECT *, lag(counters) OVER polls AS earlier, lag(ts) OVER polls AS since
        FROM readings
        WINDOW polls AS (PARTITION BY node ORDER BY ts)
    )
    WHERE since IS NOT NULL
)
SELECT node AS host, date_trunc('hour', ts) AS hour_start,
       sum(bytes_read)::BIGINT AS bytes_read, sum(bytes_written)::BIGINT AS bytes_written,
       min(since) AS silent_from
FROM steps
ANTI JOIN audit_index e ON lower(e.host) = node AND e.event_time BETWEEN since AND ts
WHERE bytes_read > 0 OR bytes_written > 0
GROUP BY 1, 2

SELECT e.doc_id, e.host, e.event_time, m.ts AS reading_ts, m.cpu_pct, m.memory_pct
FROM audit_index e
LEFT JOIN (SELECT * FROM metric_docs WHERE component = 'datanode' AND cpu_pct IS NOT NULL) m
    ON m.host.name = e.host AND m.ts BETWEEN e.event_time - INTERVAL 1 HOUR AND e.event_time
QUALIFY row_number() OVER (PARTITION BY e.doc_id ORDER BY m.ts DESC, m.doc_id DESC) = 1

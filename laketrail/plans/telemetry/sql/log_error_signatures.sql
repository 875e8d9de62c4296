SELECT component,
       upper(log_level) AS severity,
       regexp_replace(split_part(message, chr(10), 1), '[0-9]+', '#', 'g') AS signature,
       count(*) AS log_count,
       count(DISTINCT host.name) AS host_count,
       min(ts) AS first_seen,
       max(ts) AS last_seen
FROM log_docs
WHERE message IS NOT NULL AND severity IN ('WARN', 'ERROR', 'FATAL')
GROUP BY ALL

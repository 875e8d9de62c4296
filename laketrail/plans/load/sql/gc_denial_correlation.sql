WITH observed AS (
    SELECT hour_start, sum(pause) AS pause, sum(denial) AS denials
    FROM (
        SELECT date_trunc('hour', ts) AS hour_start, hadoop.namenode.gc_pause_ms AS pause, 0 AS denial
        FROM metric_docs
        UNION ALL SELECT date_trunc('hour', event_time), 0, if(allowed = 0, 1, 0) FROM audit_index
    )
    WHERE hour_start IS NOT NULL AND pause IS NOT NULL
    GROUP BY 1
),
paired AS (
    SELECT date_diff('hour', a.hour_start, b.hour_start) AS shift,
           count(*) AS pairs, corr(a.pause, b.denials) AS r
    FROM observed a
    JOIN observed b
        ON b.hour_start BETWEEN a.hour_start - INTERVAL 3 HOUR AND a.hour_start + INTERVAL 3 HOUR
    GROUP BY 1
)
SELECT shift::INTEGER AS lag_hours, coalesce(pairs, 0) AS hour_count,
       CASE WHEN abs(r) < 1e-9 THEN 0 WHEN isfinite(r) THEN r END AS correlation
FROM range(-3, 4) shifts(shift)
LEFT JOIN paired USING (shift)

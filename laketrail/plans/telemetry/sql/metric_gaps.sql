WITH intervals AS (
    SELECT host, component, ts AS gap_end,
           lag(ts) OVER (PARTITION BY host, component ORDER BY ts) AS gap_start,
           epoch_us(gap_end) - epoch_us(gap_start) AS micros
    FROM (SELECT DISTINCT host.name AS host, component, ts FROM metric_docs)
    WHERE host IS NOT NULL AND ts IS NOT NULL AND component <> 'application'
),
medians AS (
    SELECT host, component, list(micros ORDER BY micros NULLS LAST)[(count(micros) + 1) // 2] AS usual
    FROM intervals
    GROUP BY 1, 2
)
SELECT host, component, gap_start, gap_end, micros // usual - 1 AS missed_polls
FROM intervals
JOIN medians USING (host, component)
WHERE micros > 3 * usual

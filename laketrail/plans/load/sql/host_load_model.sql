WITH hourly AS (
    SELECT l.host, l.hour_start, l.cpu AS y,
           count(*) FILTER (lower(access_type) IN ('read', 'select')) AS r,
           count(*) FILTER (lower(access_type) IN ('write', 'update', 'create', 'alter', 'drop')) AS w
    FROM ($datanode_hourly_load) l
    LEFT JOIN audit_index e ON e.host = l.host AND date_trunc('hour', e.event_time) = l.hour_start
    GROUP BY ALL
),
fitted AS (
    SELECT host, count(*) AS hour_count,
           var_pop(r) * var_pop(w) - covar_pop(r, w) ^ 2 AS determinant,
           hour_count >= 24 AND min(y) < max(y) AND determinant > 1e-12 * var_pop(r) * var_pop(w) AS fits,
           (var_pop(w) * covar_pop(r, y) - covar_pop(r, w) * covar_pop(w, y)) / determinant AS b,
           (var_pop(r) * covar_pop(w, y) - covar_pop(r, w) * covar_pop(r, y)) / determinant AS c,
           avg(y) - b * avg(r) - c * avg(w) AS a
    FROM hourly
    GROUP BY 1
),
judged AS (
    SELECT host, hour_count, fits, a, b, c, 1 - avg((y - a - b * r - c * w) ^ 2) / var_pop(y) AS explained
    FROM fitted JOIN hourly USING (host)
    GROUP BY ALL
)
SELECT host, hour_count,
       CASE WHEN fits THEN if(abs(a) < 1e-9, 0, a) END AS intercept,
       CASE WHEN fits THEN if(abs(b) < 1e-9, 0, b) END AS per_read,
       CASE WHEN fits THEN if(abs(c) < 1e-9, 0, c) END AS per_write,
       CASE WHEN fits THEN if(abs(explained) < 1e-9, 0, explained) END AS r_squared
FROM judged

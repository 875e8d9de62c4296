WITH chosen AS (
    SELECT file_path, line_no, doc,
           [f FOR f IN ['eventTime', 'evtTime', 'access_time', 'event_time']
            IF json_extract_string(doc, f) IS NOT NULL][1] AS time_field
    FROM ($audit_line_objects)
    WHERE doc IS NOT NULL
),
typed AS (
    SELECT *, json_type(doc, time_field) AS kind, json_extract_string(doc, time_field) AS raw FROM chosen
),
parsed AS (
    SELECT *, CASE
        WHEN kind IN ('BIGINT', 'UBIGINT') THEN try(epoch_ms(raw::BIGINT))
        WHEN regexp_full_match(raw, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?')
            THEN try_cast(rtrim(raw, 'Z') AS TIMESTAMP)
    END AS moment
    FROM typed
)
SELECT file_path, line_no, time_field, if(year(moment) BETWEEN 1 AND 9999, moment, NULL) AS event_time
FROM parsed

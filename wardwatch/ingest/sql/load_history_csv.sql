WITH matched AS (
    SELECT line_id, regexp_extract(
        line_text || ',', '^(' || repeat('("(?:[^"]|"")*"|[^,"][^,]*|),', 6) || ')$',
        ['record', 'event_type', 'time_text', 'event_location', 'severity', 'details', 'label']) AS fields
    FROM history_csv_lines
    WHERE line_text NOT IN ('', 'EventType,Timestamp,Location,Severity,Details,Is_Anomaly')
), unquoted AS (
    SELECT line_id, fields.record <> '' AS well_formed, list_transform(
        [fields.event_type, fields.time_text, fields.event_location, fields.severity, fields.details, fields.label],
        lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS v
    FROM matched
), judged AS (
    SELECT *,
        CASE WHEN regexp_full_match(v[2], '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d')
            THEN try_cast(v[2] AS TIMESTAMP) END AS parsed,
        CASE WHEN NOT well_formed THEN 'malformed' WHEN v[2] IS NOT NULL AND parsed IS NULL THEN 'bad_time'
            WHEN v[6] NOT IN ('0', '1') THEN 'bad_label' ELSE 'ok' END AS load_status,
        load_status = 'ok' AS ok
    FROM unquoted
)
SELECT line_id, load_status, if(ok, v[1], NULL) AS event_type, if(ok, parsed, NULL) AS event_time,
    if(ok, v[3], NULL) AS event_location, if(ok, v[4], NULL) AS severity, if(ok, v[5], NULL) AS details,
    if(ok, v[6], NULL)::INT AS is_anomaly
FROM judged

WITH typed_store AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d')
            THEN try_cast(event_time AS TIMESTAMP) END AS event_time)
    FROM stored_events
), checks (check_name, failed_rows) AS (
    SELECT 'null_event_type', count(*) FROM stored_events WHERE event_type IS NULL
    UNION ALL SELECT 'null_event_time', count(*) FROM stored_events WHERE event_time IS NULL
    UNION ALL SELECT 'null_event_location', count(*) FROM stored_events WHERE event_location IS NULL
    UNION ALL SELECT 'null_severity', count(*) FROM stored_events WHERE severity IS NULL
    UNION ALL SELECT 'null_details', count(*) FROM stored_events WHERE details IS NULL
    UNION ALL SELECT 'unreadable_time', count(event_time) - (SELECT count(event_time) FROM typed_store) FROM stored_events
    UNION ALL SELECT 'unknown_severity', count(*) FROM stored_events WHERE severity NOT IN ('low', 'medium', 'high')
    UNION ALL SELECT 'repeated_event', count(*) - count(DISTINCT (event_type, event_time, event_location, severity, details))
    FROM stored_events
)
SELECT *, failed_rows * 100 <= total_rows AS passed
FROM (SELECT *, (SELECT count(*) FROM stored_events) AS total_rows FROM checks)

WITH records AS (
    SELECT nullif(event_type, '') AS event_type, strftime(event_time, '%Y-%m-%d %H:%M:%S')::TIMESTAMP AS event_time,
        nullif(event_location, '') AS event_location, nullif(severity, '') AS severity, nullif(details, '') AS details,
        is_anomaly
    FROM labelled_events
)
SELECT *,
    row_number() OVER (PARTITION BY event_type, event_time, event_location, severity, details, is_anomaly) AS copy_no
FROM records

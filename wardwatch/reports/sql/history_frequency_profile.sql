WITH keyed AS (
    SELECT 'type' AS report, event_type AS key_1, NULL::VARCHAR AS key_2 FROM labelled_events
    UNION ALL SELECT 'location', event_location, NULL FROM labelled_events
    UNION ALL SELECT 'severity', severity, NULL FROM labelled_events
    UNION ALL SELECT 'hour', hour(event_time)::VARCHAR, NULL FROM labelled_events
    UNION ALL SELECT 'weekday', (dayofweek(event_time) + 1)::VARCHAR, NULL FROM labelled_events
    UNION ALL SELECT 'month', month(event_time)::VARCHAR, NULL FROM labelled_events
    UNION ALL SELECT 'year', year(event_time)::VARCHAR, NULL FROM labelled_events
    UNION ALL SELECT 'type_location', event_type, event_location FROM labelled_events
    UNION ALL SELECT 'type_severity', event_type, severity FROM labelled_events
    UNION ALL SELECT 'location_severity', event_location, severity FROM labelled_events
    UNION ALL SELECT 'window_type', strftime(event_time, '%Y-%m-%d %H:00:00'), event_type FROM labelled_events
)
SELECT *, count(*) AS event_count FROM keyed WHERE report <> 'window_type' OR key_1 IS NOT NULL GROUP BY ALL

WITH keyed AS (
    SELECT 'type' AS report, event_type AS key_1, NULL::VARCHAR AS key_2 FROM labelled_events
    UNION ALL SELECT 'severity', severity, NULL FROM labelled_events
    UNION ALL SELECT 'location', event_location, NULL FROM labelled_events
    UNION ALL SELECT 'anomaly', is_anomaly::VARCHAR, NULL FROM labelled_events
    UNION ALL SELECT 'type_severity', event_type, severity FROM labelled_events
    UNION ALL SELECT 'type_location', event_type, event_location FROM labelled_events
    UNION ALL SELECT 'date_type', event_time::DATE::VARCHAR, event_type FROM labelled_events
    UNION ALL SELECT 'date_severity', event_time::DATE::VARCHAR, severity FROM labelled_events
), counts AS (
    SELECT *, count(*)::DOUBLE AS measure
    FROM keyed
    WHERE key_1 IS NOT NULL AND (key_2 IS NOT NULL OR NOT contains(report, '_'))
    GROUP BY ALL
)
SELECT * FROM counts
UNION ALL
SELECT 'daily_spread', key_2, unnest(['min', 'q1', 'median', 'q3', 'max']),
    unnest(quantile_cont(measure, [0, 0.25, 0.5, 0.75, 1]))
FROM counts
WHERE report = 'date_type'
GROUP BY key_2

WITH typed_store AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d')
            THEN try_cast(event_time AS TIMESTAMP) END AS event_time)
    FROM stored_events
), keyed AS (
    SELECT 'type' AS report, event_type AS key_1, NULL::VARCHAR AS key_2 FROM typed_store
    UNION ALL SELECT 'location', event_location, NULL FROM typed_store
    UNION ALL SELECT 'severity', severity, NULL FROM typed_store
    UNION ALL SELECT 'date', event_time::DATE::VARCHAR, NULL FROM typed_store
    UNION ALL SELECT 'weekday', dayname(event_time), NULL FROM typed_store
    UNION ALL SELECT 'type_severity', event_type, severity FROM typed_store
    UNION ALL SELECT 'location_type', event_location, event_type FROM typed_store
    UNION ALL SELECT 'date_type', event_time::DATE::VARCHAR, event_type FROM typed_store
)
SELECT report, key_1, key_2, count(*) AS event_count,
    count(*) / sum(count(*)) OVER (PARTITION BY report, CASE WHEN report = 'location_type' THEN key_1 END) AS share
FROM keyed
WHERE key_1 IS NOT NULL AND (key_2 IS NOT NULL OR NOT contains(report, '_'))
GROUP BY report, key_1, key_2

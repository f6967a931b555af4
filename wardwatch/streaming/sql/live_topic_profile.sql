WITH messages AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc
    FROM topic_messages
    WHERE topic IN ('hospital_admission', 'emergency_incident', 'vaccination', 'low', 'medium', 'high', 'general_events')
), decoded AS (
    SELECT *, doc ->> 'EventType' AS event_type, doc ->> 'Timestamp' AS time_text, doc ->> 'Location' AS event_location,
        doc ->> 'Severity' AS severity, doc ->> 'Details' AS details,
        CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
            THEN try_cast(time_text AS TIMESTAMP) END AS event_time
    FROM messages
), keyed AS (
    SELECT 'type' AS report, event_type AS key_1, NULL::VARCHAR AS key_2 FROM decoded
    UNION ALL SELECT 'location', event_location, NULL FROM decoded
    UNION ALL SELECT 'severity', severity, NULL FROM decoded
    UNION ALL SELECT 'hour', hour(event_time)::VARCHAR, NULL FROM decoded
    UNION ALL SELECT 'weekday', (dayofweek(event_time) + 1)::VARCHAR, NULL FROM decoded
    UNION ALL SELECT 'month', month(event_time)::VARCHAR, NULL FROM decoded
    UNION ALL SELECT 'year', year(event_time)::VARCHAR, NULL FROM decoded
    UNION ALL SELECT 'type_location', event_type, event_location FROM decoded
    UNION ALL SELECT 'type_severity', event_type, severity FROM decoded
    UNION ALL SELECT 'location_severity', event_location, severity FROM decoded
    UNION ALL SELECT 'window_type', strftime(event_time, '%Y-%m-%d %H:00:00'), event_type FROM decoded
)
SELECT *, count(*) AS event_count FROM keyed WHERE report <> 'window_type' OR key_1 IS NOT NULL GROUP BY ALL

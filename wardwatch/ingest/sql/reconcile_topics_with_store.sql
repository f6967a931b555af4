WITH messages AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc
    FROM topic_messages
    WHERE topic IN ('hospital_admission', 'emergency_incident', 'vaccination', 'low', 'medium', 'high', 'general_events')
), sides AS (
    SELECT event_type, event_time, event_location, severity, details, false AS published FROM stored_events
    UNION ALL
    SELECT doc ->> 'EventType', doc ->> 'Timestamp', doc ->> 'Location', doc ->> 'Severity', doc ->> 'Details', true
    FROM messages
    WHERE doc IS NOT NULL
)
SELECT event_type, event_time, event_location, severity, details,
    count(*) FILTER (published) AS published_count, count(*) FILTER (NOT published) AS stored_count,
    CASE WHEN stored_count = 0 THEN 'never_stored' WHEN published_count = 0 THEN 'never_published'
        ELSE 'count_differs' END AS finding
FROM sides
GROUP BY event_type, event_time, event_location, severity, details
HAVING published_count <> stored_count

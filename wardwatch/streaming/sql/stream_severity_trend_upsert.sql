WITH messages AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc
    FROM topic_messages
), decoded AS (
    SELECT *, doc ->> 'EventType' AS event_type, doc ->> 'Timestamp' AS time_text, doc ->> 'Location' AS event_location,
        doc ->> 'Severity' AS severity, doc ->> 'Details' AS details,
        CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d')
            THEN try_cast(time_text AS TIMESTAMP) END AS event_time
    FROM messages
), both_sources AS (
    SELECT event_time, severity FROM labelled_events
    UNION ALL
    SELECT event_time, severity FROM decoded WHERE json_type(doc, 'Severity') = 'VARCHAR'
)
SELECT event_time::DATE AS event_date, severity, count(*) AS event_count
FROM both_sources
WHERE event_time IS NOT NULL AND severity IS NOT NULL
GROUP BY ALL

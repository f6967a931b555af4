WITH messages AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc
    FROM feed_messages
), decoded AS (
    SELECT *, doc ->> 'EventType' AS event_type, doc ->> 'Timestamp' AS time_text, doc ->> 'Location' AS event_location,
        doc ->> 'Severity' AS severity, doc ->> 'Details' AS details,
        CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d')
            THEN try_cast(time_text AS TIMESTAMP) END AS event_time
    FROM messages
)
SELECT message_id, event_type, event_location, event_time, lag(message_id) OVER series AS previous_message_id,
    coalesce(date_diff('second', lag(event_time) OVER series, event_time), 0) AS gap_seconds
FROM decoded
WHERE event_time IS NOT NULL AND json_type(doc, 'EventType') = 'VARCHAR' AND json_type(doc, 'Location') = 'VARCHAR'
WINDOW series AS (PARTITION BY event_type, event_location ORDER BY arrived_at, message_id)

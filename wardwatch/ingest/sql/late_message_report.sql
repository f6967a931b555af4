WITH messages AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc
    FROM feed_messages
), decoded AS (
    SELECT *, doc ->> 'EventType' AS event_type, doc ->> 'Timestamp' AS time_text, doc ->> 'Location' AS event_location,
        doc ->> 'Severity' AS severity, doc ->> 'Details' AS details,
        CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d')
            THEN try_cast(time_text AS TIMESTAMP) END AS event_time
    FROM messages
), seen AS (
    SELECT message_id, event_time, max(event_time) OVER (
        ORDER BY arrived_at, message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen
    FROM decoded
    WHERE event_time IS NOT NULL
)
SELECT *, date_diff('second', event_time, newest_seen) AS seconds_behind FROM seen WHERE seconds_behind > 60

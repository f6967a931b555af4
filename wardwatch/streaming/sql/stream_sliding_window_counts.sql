-- Holds when the feed is read as one batch, in which no message is late.
WITH messages AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc
    FROM feed_messages
), decoded AS (
    SELECT *, doc ->> 'EventType' AS event_type, doc ->> 'Timestamp' AS time_text, doc ->> 'Location' AS event_location,
        doc ->> 'Severity' AS severity, doc ->> 'Details' AS details,
        CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d')
            THEN try_cast(time_text AS TIMESTAMP) END AS event_time
    FROM messages
), windowed AS (
    SELECT *, time_bucket(INTERVAL 30 SECOND, event_time) - to_seconds(unnest([0, 30])) AS window_start FROM decoded
)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, event_type, event_location, severity,
    count(*) AS event_count
FROM windowed
WHERE window_start + INTERVAL 2 MINUTE <= (SELECT max(event_time) FROM decoded)
GROUP BY ALL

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
SELECT message_id, doc IS NOT NULL AS is_object, event_type, event_time, event_location, severity, details,
    event_time::DATE AS event_date, hour(event_time)::INT AS hour_of_day, (dayofweek(event_time) + 1)::INT AS day_of_week,
    day(event_time)::INT AS day_of_month, month(event_time)::INT AS month_no, year(event_time)::INT AS year_no
FROM decoded

WITH messages AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc
    FROM outcome_messages
), decoded AS (
    SELECT *, doc ->> 'EventType' AS event_type, doc ->> 'Timestamp' AS time_text, doc ->> 'Location' AS event_location,
        doc ->> 'Severity' AS severity, doc ->> 'Details' AS details,
        CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d')
            THEN try_cast(time_text AS TIMESTAMP) END AS event_time
    FROM messages
), verdicts AS (
    SELECT event_type, event_time, event_location, severity, details, try_cast(doc ->> 'Is_Anomaly' AS DOUBLE) AS label
    FROM decoded
    WHERE json_type(doc, 'EventType') = 'VARCHAR' AND json_type(doc, 'Location') = 'VARCHAR'
        AND json_type(doc, 'Severity') = 'VARCHAR' AND (details IS NULL OR json_type(doc, 'Details') = 'VARCHAR')
        AND event_time IS NOT NULL AND json_type(doc, 'Is_Anomaly') <> 'VARCHAR' AND label IN (0, 1)
    QUALIFY row_number() OVER (
        PARTITION BY event_type, event_time, event_location, severity, details ORDER BY arrived_at DESC, message_id DESC) = 1
)
SELECT f.event_location,
    count(*) FILTER (is_anomaly = 1 AND label = 1) AS true_pos,
    count(*) FILTER (is_anomaly = 1 AND label = 0) AS false_pos,
    count(*) FILTER (is_anomaly <> 1 AND label = 1) AS false_neg,
    count(*) FILTER (is_anomaly <> 1 AND label = 0) AS true_neg,
    count(*) FILTER (label IS NULL) AS unreviewed
FROM past_anomaly_flags f LEFT JOIN verdicts v
    ON f.event_type = v.event_type AND f.event_time = v.event_time AND f.event_location = v.event_location
    AND f.severity = v.severity AND f.details IS NOT DISTINCT FROM v.details
WHERE f.event_location IS NOT NULL
GROUP BY f.event_location

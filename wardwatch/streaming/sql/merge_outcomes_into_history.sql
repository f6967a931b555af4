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
SELECT row_no, coalesce(h.event_type, v.event_type) AS event_type, coalesce(h.event_time, v.event_time) AS event_time,
    coalesce(h.event_location, v.event_location) AS event_location, coalesce(h.severity, v.severity) AS severity,
    coalesce(h.details, v.details) AS details, coalesce(label::INT, is_anomaly) AS is_anomaly,
    CASE WHEN row_no IS NULL THEN 'added' WHEN label IS NULL THEN 'history' ELSE 'reviewed' END AS label_source
FROM labelled_events h FULL JOIN verdicts v
    ON h.event_type = v.event_type AND h.event_time = v.event_time AND h.event_location = v.event_location
    AND h.severity = v.severity AND h.details IS NOT DISTINCT FROM v.details

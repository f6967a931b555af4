WITH messages AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc
    FROM feed_messages
), words AS (
    SELECT message_id, lower(doc ->> 'EventType') AS type_word, lower(coalesce(doc ->> 'Severity', 'low')) AS severity_word
    FROM messages
    WHERE NOT (doc IS NULL OR coalesce(json_type(doc, 'EventType'), 'VARCHAR') <> 'VARCHAR'
            OR coalesce(json_type(doc, 'Severity'), 'VARCHAR') <> 'VARCHAR')
), routed AS (
    SELECT message_id, type_word AS topic, 'type' AS routed_by
    FROM words
    WHERE type_word IN ('hospital_admission', 'emergency_incident', 'vaccination')
    UNION ALL
    SELECT message_id, severity_word, 'severity' FROM words WHERE severity_word IN ('low', 'medium', 'high')
)
SELECT * FROM routed
UNION ALL
SELECT message_id, 'general_events', 'fallback' FROM words ANTI JOIN routed USING (message_id)

WITH messages AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc
    FROM feed_messages
), judged AS (
    SELECT *,
        doc IS NULL OR coalesce(json_type(doc, 'EventType'), 'VARCHAR') <> 'VARCHAR'
            OR coalesce(json_type(doc, 'Severity'), 'VARCHAR') <> 'VARCHAR' AS is_dead,
        MAP {'hospital_admission': 'hospital_admission', 'emergency_incident': 'emergency_incident',
            'vaccination': 'vaccination', 'low': 'low', 'medium': 'medium', 'high': 'high', 'other': 'general_events'}
            AS topics
    FROM messages
)
SELECT message_id,
    if(is_dead, '__dead_letter', coalesce(topics[lower(coalesce(doc ->> 'EventType', 'other'))],
        topics[lower(coalesce(doc ->> 'Severity', 'low'))], 'general_events')) AS topic,
    NOT is_dead AND list_has_all(json_keys(doc), ['EventType', 'Timestamp', 'Location', 'Severity', 'Details'])
        AS is_stored
FROM judged

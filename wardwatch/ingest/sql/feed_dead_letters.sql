WITH messages AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc
    FROM feed_messages
), checked AS (
    SELECT *, list_filter(['EventType', 'Timestamp', 'Location', 'Severity', 'Details'],
        lambda name: NOT list_contains(json_keys(doc), name)) AS absent
    FROM messages
)
SELECT message_id, arrived_at,
    CASE WHEN doc IS NULL THEN 'not_an_object' WHEN json_type(doc, 'EventType') <> 'VARCHAR' THEN 'bad_event_type'
        WHEN json_type(doc, 'Severity') <> 'VARCHAR' THEN 'bad_severity' WHEN len(absent) > 0 THEN 'missing_key'
    END AS reason,
    CASE WHEN doc IS NOT NULL THEN coalesce(array_to_string(absent, ','), '') END AS missing_keys,
    payload
FROM checked
WHERE reason IS NOT NULL

WITH messages AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc
    FROM feed_messages
), entries AS (
    SELECT arrived_at, unnest(json_keys(doc)) AS key_name, unnest(json_type(doc, '$.*')) AS kind FROM messages
    UNION ALL
    SELECT arrived_at, NULL, 'not_an_object' FROM messages WHERE doc IS NULL
)
SELECT key_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_kind,
    count(*) AS message_count, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM entries
GROUP BY ALL

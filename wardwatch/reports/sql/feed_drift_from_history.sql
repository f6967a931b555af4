WITH messages AS (
    SELECT arrived_at::DATE AS arrival_date,
        CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc
    FROM feed_messages
), feed AS (
    SELECT arrival_date, column_name, doc ->> key AS value, count(*) AS n,
        count(*) / sum(count(*)) OVER (PARTITION BY arrival_date, column_name) AS share
    FROM messages, (VALUES ('event_type', 'EventType'), ('event_location', 'Location'), ('severity', 'Severity'))
        AS keys(column_name, key)
    WHERE json_type(doc, key) = 'VARCHAR'
    GROUP BY 1, 2, 3
), history AS (
    SELECT column_name, value, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS usual_share
    FROM (SELECT event_type, event_location, severity FROM labelled_events)
        UNPIVOT (value FOR column_name IN (event_type, event_location, severity))
    GROUP BY 1, 2
), expected AS (
    SELECT * FROM (SELECT DISTINCT arrival_date, column_name FROM feed) JOIN history USING (column_name)
)
SELECT arrival_date, column_name, sum(n)::BIGINT AS message_count,
    coalesce(sum(n) FILTER (usual_share IS NULL), 0)::BIGINT AS unseen_messages,
    count(*) FILTER (usual_share IS NULL) AS unseen_values,
    CASE WHEN count(usual_share) > 0 THEN sum(abs(coalesce(share, 0) - coalesce(usual_share, 0))) / 2 END AS distance
FROM feed FULL JOIN expected USING (arrival_date, column_name, value)
GROUP BY 1, 2

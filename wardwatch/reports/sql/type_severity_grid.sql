WITH counts AS (
    SELECT event_type, severity, count(*) AS event_count
    FROM labelled_events
    WHERE event_type IS NOT NULL AND severity IS NOT NULL
    GROUP BY ALL
), cells AS (
    SELECT event_type, unnest((SELECT list(DISTINCT severity) FROM counts)) AS severity
    FROM (SELECT DISTINCT event_type FROM counts)
)
SELECT event_type, severity, (dense_rank() OVER (ORDER BY event_type))::INT AS type_position,
    (dense_rank() OVER (ORDER BY severity))::INT AS severity_position, event_count
FROM cells LEFT JOIN counts USING (event_type, severity)

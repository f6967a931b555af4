WITH counts AS (
    SELECT event_type, event_location, count(*) AS event_count
    FROM labelled_events
    WHERE event_type IS NOT NULL AND event_location IS NOT NULL
    GROUP BY ALL
), cells AS (
    SELECT event_type, unnest((SELECT list(DISTINCT event_location) FROM counts)) AS event_location
    FROM (SELECT DISTINCT event_type FROM counts)
)
SELECT event_type, event_location, (dense_rank() OVER (ORDER BY event_type))::INT AS type_position,
    (dense_rank() OVER (ORDER BY event_location))::INT AS location_position, event_count
FROM cells LEFT JOIN counts USING (event_type, event_location)

WITH listed AS (
    SELECT *, (SELECT list(DISTINCT event_type ORDER BY event_type) FROM labelled_events) AS types,
        (SELECT list(DISTINCT event_location ORDER BY event_location) FROM labelled_events) AS locations
    FROM labelled_events
)
SELECT row_no, list_position(['low', 'medium', 'high'], severity) - 1 AS severity_code,
    [(value IS NOT DISTINCT FROM event_type)::INT FOR value IN types IF value IS NOT NULL] AS type_flags,
    [(value IS NOT DISTINCT FROM event_location)::INT FOR value IN locations IF value IS NOT NULL] AS location_flags
FROM listed

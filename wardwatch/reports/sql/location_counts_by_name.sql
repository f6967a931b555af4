SELECT event_location, count(*) AS event_count, (row_number() OVER (ORDER BY event_location))::INT AS sort_position
FROM labelled_events
WHERE event_location IS NOT NULL
GROUP BY event_location

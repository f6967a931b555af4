SELECT event_location, count(*) AS event_count, count(level) AS rated_count, avg(level) AS mean_severity
FROM (SELECT event_location, list_position(['low', 'medium', 'high'], severity) AS level FROM stored_events)
WHERE event_location IS NOT NULL
GROUP BY event_location

SELECT event_type,
    count(*) FILTER (severity = 'low') AS low_count,
    count(*) FILTER (severity = 'medium') AS medium_count,
    count(*) FILTER (severity = 'high') AS high_count,
    count(*) FILTER (severity NOT IN ('low', 'medium', 'high')) AS other_count
FROM stored_events
WHERE event_type IS NOT NULL AND severity IS NOT NULL
GROUP BY event_type

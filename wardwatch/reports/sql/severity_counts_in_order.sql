SELECT severity, count(*) AS event_count,
    (row_number() OVER (ORDER BY list_position(['low', 'medium', 'high'], severity) NULLS LAST, severity))::INT
        AS sort_position
FROM stored_events
WHERE severity IS NOT NULL
GROUP BY severity

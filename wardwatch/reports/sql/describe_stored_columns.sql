WITH stacked AS (
    SELECT unnest(['event_type', 'event_time', 'event_location', 'severity', 'details']) AS column_name,
        unnest([event_type, event_time, event_location, severity, details]) AS value
    FROM stored_events
), counts AS (
    SELECT column_name, value, count(*) AS n FROM stacked WHERE value IS NOT NULL GROUP BY ALL
)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS value_count, count(value) AS distinct_count,
    first(value ORDER BY n DESC, value) AS top_value, coalesce(max(n), 0) AS top_count
FROM (SELECT unnest(['event_type', 'event_time', 'event_location', 'severity', 'details']) AS column_name)
LEFT JOIN counts USING (column_name)
GROUP BY column_name

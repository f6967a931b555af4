WITH stacked AS (
    SELECT unnest(['event_type', 'event_location', 'severity']) AS column_name,
        unnest([event_type, event_location, severity]) AS category_value
    FROM labelled_events
)
SELECT column_name, category_value, count(*) AS event_count,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category_value) - 1)::INT AS category_index
FROM stacked
WHERE category_value IS NOT NULL
GROUP BY column_name, category_value

WITH cleaned AS (
    SELECT * REPLACE (CASE WHEN severity IN ('low', 'medium', 'high') THEN severity END AS severity) FROM stored_events
), firsts AS (
    SELECT
        CASE WHEN event_type IS NOT NULL THEN min(row_id) OVER (PARTITION BY event_type) END AS event_type,
        CASE WHEN event_location IS NOT NULL THEN min(row_id) OVER (PARTITION BY event_location) END AS event_location,
        CASE WHEN severity IS NOT NULL THEN min(row_id) OVER (PARTITION BY severity) END AS severity
    FROM cleaned
), codes AS (
    SELECT
        if(event_type IS NULL, -1, dense_rank() OVER (ORDER BY event_type NULLS LAST) - 1) AS event_type,
        if(event_location IS NULL, -1, dense_rank() OVER (ORDER BY event_location NULLS LAST) - 1) AS event_location,
        if(severity IS NULL, -1, dense_rank() OVER (ORDER BY severity NULLS LAST) - 1) AS severity
    FROM firsts
), matrix (variable_1, variable_2, correlation) AS (
    SELECT 'event_type', 'event_type', corr(event_type, event_type) FROM codes
    UNION ALL SELECT 'event_type', 'event_location', corr(event_type, event_location) FROM codes
    UNION ALL SELECT 'event_type', 'severity', corr(event_type, severity) FROM codes
    UNION ALL SELECT 'event_location', 'event_type', corr(event_location, event_type) FROM codes
    UNION ALL SELECT 'event_location', 'event_location', corr(event_location, event_location) FROM codes
    UNION ALL SELECT 'event_location', 'severity', corr(event_location, severity) FROM codes
    UNION ALL SELECT 'severity', 'event_type', corr(severity, event_type) FROM codes
    UNION ALL SELECT 'severity', 'event_location', corr(severity, event_location) FROM codes
    UNION ALL SELECT 'severity', 'severity', corr(severity, severity) FROM codes
)
SELECT variable_1, variable_2, CASE WHEN isfinite(correlation) THEN correlation END AS correlation FROM matrix

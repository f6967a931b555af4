WITH firsts AS (
    SELECT row_id,
        CASE WHEN event_type IS NOT NULL THEN min(row_id) OVER (PARTITION BY event_type) END AS type_row,
        CASE WHEN event_location IS NOT NULL THEN min(row_id) OVER (PARTITION BY event_location) END AS location_row,
        CASE WHEN severity IS NOT NULL THEN min(row_id) OVER (PARTITION BY severity) END AS severity_row
    FROM stored_events
)
SELECT row_id,
    if(type_row IS NULL, -1, dense_rank() OVER (ORDER BY type_row NULLS LAST) - 1)::INT AS type_code,
    if(location_row IS NULL, -1, dense_rank() OVER (ORDER BY location_row NULLS LAST) - 1)::INT AS location_code,
    if(severity_row IS NULL, -1, dense_rank() OVER (ORDER BY severity_row NULLS LAST) - 1)::INT AS severity_code
FROM firsts

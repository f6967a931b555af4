WITH typed_store AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d')
            THEN try_cast(event_time AS TIMESTAMP) END AS event_time)
    FROM stored_events
)
SELECT event_time::DATE AS event_date,
    nullif(count(*) FILTER (event_type = 'hospital_admission'), 0) AS hospital_admission,
    nullif(count(*) FILTER (event_type = 'emergency_incident'), 0) AS emergency_incident,
    nullif(count(*) FILTER (event_type = 'vaccination'), 0) AS vaccination,
    nullif(count(*) FILTER (event_type = 'health_mention'), 0) AS health_mention,
    nullif(count(*) FILTER (event_type = 'general_health_report'), 0) AS general_health_report,
    nullif(count(*) FILTER (event_type = 'pharmacy_sale'), 0) AS pharmacy_sale,
    nullif(count(*) FILTER (event_type NOT IN (
        'hospital_admission', 'emergency_incident', 'vaccination',
        'health_mention', 'general_health_report', 'pharmacy_sale')), 0) AS other_types
FROM typed_store
WHERE event_time IS NOT NULL AND event_type IS NOT NULL
GROUP BY 1

SELECT event_location,
    count(*) FILTER (event_type = 'hospital_admission') AS hospital_admission,
    count(*) FILTER (event_type = 'emergency_incident') AS emergency_incident,
    count(*) FILTER (event_type = 'vaccination') AS vaccination,
    count(*) FILTER (event_type = 'health_mention') AS health_mention,
    count(*) FILTER (event_type = 'general_health_report') AS general_health_report,
    count(*) FILTER (event_type = 'pharmacy_sale') AS pharmacy_sale,
    count(*) FILTER (event_type NOT IN (
        'hospital_admission', 'emergency_incident', 'vaccination',
        'health_mention', 'general_health_report', 'pharmacy_sale')) AS other_types
FROM stored_events
WHERE event_location IS NOT NULL AND event_type IS NOT NULL
GROUP BY event_location

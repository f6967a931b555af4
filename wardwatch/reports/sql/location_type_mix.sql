SELECT event_location, count(*) AS event_count,
    count(*) FILTER (event_type = 'hospital_admission') / count(*) AS hospital_admission,
    count(*) FILTER (event_type = 'emergency_incident') / count(*) AS emergency_incident,
    count(*) FILTER (event_type = 'vaccination') / count(*) AS vaccination,
    count(*) FILTER (event_type = 'health_mention') / count(*) AS health_mention,
    count(*) FILTER (event_type = 'general_health_report') / count(*) AS general_health_report,
    count(*) FILTER (event_type = 'pharmacy_sale') / count(*) AS pharmacy_sale,
    count(*) FILTER (event_type NOT IN (
        'hospital_admission', 'emergency_incident', 'vaccination',
        'health_mention', 'general_health_report', 'pharmacy_sale')) / count(*) AS other_types
FROM stored_events
WHERE event_location IS NOT NULL AND event_type IS NOT NULL
GROUP BY event_location

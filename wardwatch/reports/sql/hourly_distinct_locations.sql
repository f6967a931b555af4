SELECT date_trunc('hour', event_time) AS window_start, count(DISTINCT event_location) AS location_count
FROM labelled_events
WHERE event_time IS NOT NULL
GROUP BY ALL

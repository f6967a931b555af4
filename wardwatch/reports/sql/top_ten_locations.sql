SELECT (row_number() OVER (ORDER BY count(*) DESC, event_location))::INT AS rank_no, event_location,
    count(*) AS event_count
FROM stored_events
WHERE event_location IS NOT NULL
GROUP BY event_location
QUALIFY rank_no <= 10

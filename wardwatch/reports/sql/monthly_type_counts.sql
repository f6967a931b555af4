SELECT date_trunc('month', event_time)::DATE AS month_start, event_type, count(*) AS event_count
FROM labelled_events
WHERE event_time IS NOT NULL AND event_type IS NOT NULL
GROUP BY ALL

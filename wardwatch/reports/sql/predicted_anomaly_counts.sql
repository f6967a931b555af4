SELECT event_location, event_type, count(*) AS scored_count, count(*) FILTER (is_anomaly = 1) AS flagged_count
FROM past_anomaly_flags
WHERE event_location IS NOT NULL AND event_type IS NOT NULL
GROUP BY ALL

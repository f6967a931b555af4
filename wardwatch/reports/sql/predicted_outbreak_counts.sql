SELECT event_location, severity, count(*) AS scored_count, count(*) FILTER (is_anomaly IN ('1', '1.0')) AS flagged_count
FROM past_outbreak_flags
WHERE event_location IS NOT NULL AND severity IS NOT NULL
GROUP BY ALL

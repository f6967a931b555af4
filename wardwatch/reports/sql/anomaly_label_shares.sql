SELECT is_anomaly, if(is_anomaly = 0, 'Non-Anomaly', 'Anomaly') AS label_name, count(*) AS event_count,
    100 * count(*) / sum(count(*)) OVER () AS share_percent
FROM labelled_events
WHERE is_anomaly IS NOT NULL
GROUP BY is_anomaly

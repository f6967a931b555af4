WITH history AS (
    SELECT event_location, count(*) AS events, avg(list_position(['low', 'medium', 'high'], severity)) AS mean_severity,
        avg(is_anomaly) FILTER (is_anomaly IN (0, 1)) AS anomaly_rate
    FROM labelled_events
    GROUP BY ALL
), anomaly_model AS (
    SELECT event_location, count(*) FILTER (is_anomaly = 1) AS anomalies FROM past_anomaly_flags GROUP BY ALL
), risk_model AS (
    SELECT event_location, count(*) FILTER (is_anomaly IN ('1', '1.0')) AS outbreaks FROM past_outbreak_flags GROUP BY ALL
)
SELECT event_location, coalesce(events, 0) AS event_count, mean_severity, anomaly_rate,
    coalesce(anomalies, 0) AS anomaly_flags, coalesce(outbreaks, 0) AS outbreak_flags
FROM history FULL JOIN anomaly_model USING (event_location) FULL JOIN risk_model USING (event_location)
WHERE event_location IS NOT NULL

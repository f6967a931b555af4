WITH anomalies AS (
    SELECT event_time, event_location FROM labelled_events WHERE is_anomaly = 1
    UNION ALL
    SELECT event_time, event_location FROM past_anomaly_flags WHERE is_anomaly = 1
), daily AS (
    SELECT event_time::DATE AS event_date, event_location, count(*) AS outbreak_count
    FROM anomalies
    WHERE event_time IS NOT NULL AND event_location IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM daily

WITH daily AS (
    SELECT event_location, event_time::DATE AS event_date, count(*) AS event_count,
        count(*) FILTER (is_anomaly = 1) AS anomaly_count
    FROM labelled_events
    WHERE event_location IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
), fenced AS (
    SELECT *, quantile_cont(event_count, [0.25, 0.75]) OVER (PARTITION BY event_location) AS q FROM daily
)
SELECT event_location, event_date, event_count, q[2] + 1.5 * (q[2] - q[1]) AS upper_fence, anomaly_count
FROM fenced
WHERE event_count > upper_fence

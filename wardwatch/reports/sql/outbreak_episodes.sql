WITH anomalies AS (
    SELECT event_time, event_location FROM labelled_events WHERE is_anomaly = 1
    UNION ALL
    SELECT event_time, event_location FROM past_anomaly_flags WHERE is_anomaly = 1
), daily AS (
    SELECT event_time::DATE AS event_date, event_location, count(*) AS outbreak_count
    FROM anomalies
    WHERE event_time IS NOT NULL AND event_location IS NOT NULL
    GROUP BY ALL
), fenced AS (
    SELECT *, quantile_cont(outbreak_count, [0.25, 0.75]) OVER (PARTITION BY event_location) AS q FROM daily
), high AS (
    SELECT *, event_date - (row_number() OVER (PARTITION BY event_location ORDER BY event_date))::INT AS episode
    FROM fenced
    WHERE outbreak_count > q[2] + 1.5 * (q[2] - q[1])
)
SELECT event_location, min(event_date) AS first_date, max(event_date) AS last_date, count(*)::INT AS day_count,
    sum(high.outbreak_count)::BIGINT AS outbreak_count,
    first(event_date ORDER BY high.outbreak_count DESC, event_date) AS peak_date
FROM high
GROUP BY event_location, episode

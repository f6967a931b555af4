WITH daily AS (
    SELECT event_type, count(*) AS n
    FROM labelled_events
    WHERE event_time IS NOT NULL AND event_type IS NOT NULL
    GROUP BY event_type, event_time::DATE
), boxes AS (
    SELECT event_type, quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.5) AS median_count, quantile_cont(n, 0.75) AS q3
    FROM daily
    GROUP BY event_type
), judged AS (
    SELECT *, n BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside FROM daily JOIN boxes USING (event_type)
)
SELECT event_type, count(*) AS day_count, min(n) AS min_count, q1, median_count, q3, max(n) AS max_count,
    min(n) FILTER (inside) AS low_whisker, max(n) FILTER (inside) AS high_whisker,
    count(*) FILTER (NOT inside) AS outlier_days
FROM judged
GROUP BY ALL

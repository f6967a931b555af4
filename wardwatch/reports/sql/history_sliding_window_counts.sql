WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 30 SECOND, event_time) - to_seconds(unnest([0, 30])) AS window_start
    FROM labelled_events
    WHERE event_time IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, event_type, event_location, severity,
    count(*) AS event_count
FROM windowed
GROUP BY ALL

WITH typed_store AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d')
            THEN try_cast(event_time AS TIMESTAMP) END AS event_time)
    FROM stored_events
), events AS (
    SELECT event_time::DATE AS event_date, event_type FROM labelled_events
    UNION ALL
    SELECT event_time::DATE, event_type FROM typed_store WHERE event_time::DATE BETWEEN '2024-12-01' AND '2025-01-31'
)
SELECT event_date, event_type, count(*) AS event_count, event_date BETWEEN '2024-12-01' AND '2025-01-31' AS backfilled
FROM events
WHERE event_date IS NOT NULL AND event_type IS NOT NULL
GROUP BY event_date, event_type

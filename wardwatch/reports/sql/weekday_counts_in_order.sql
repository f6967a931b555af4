WITH typed_store AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d')
            THEN try_cast(event_time AS TIMESTAMP) END AS event_time)
    FROM stored_events
)
SELECT isodow(event_time)::INT AS weekday_no, dayname(event_time) AS weekday_name, count(*) AS event_count
FROM typed_store
WHERE event_time IS NOT NULL
GROUP BY ALL

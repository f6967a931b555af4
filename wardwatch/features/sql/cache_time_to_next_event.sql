WITH linked AS (
    SELECT row_no, epoch_us(lead(event_time) OVER series) - epoch_us(event_time) AS gap
    FROM labelled_events
    WHERE event_type IS NOT NULL AND event_location IS NOT NULL AND event_time IS NOT NULL
    WINDOW series AS (PARTITION BY event_type, event_location ORDER BY event_time, row_no)
)
SELECT row_no, event_type, event_location, event_time, coalesce(gap, 0) AS gap_micros
FROM labelled_events LEFT JOIN linked USING (row_no)

WITH numbers AS (
    SELECT row_no,
        floor(epoch(event_time))::DOUBLE AS seconds_value,
        (DATE '2025-04-01' - event_time::DATE)::DOUBLE AS age_value,
        hour(event_time)::DOUBLE AS hour_value,
        (dayofweek(event_time) + 1)::DOUBLE AS weekday_value,
        month(event_time)::DOUBLE AS month_value
    FROM labelled_events
    WHERE event_time IS NOT NULL
)
SELECT row_no,
    coalesce((seconds_value - min(seconds_value) OVER ())
        / nullif(max(seconds_value) OVER () - min(seconds_value) OVER (), 0), 0.5) AS seconds_scaled,
    coalesce((age_value - min(age_value) OVER ())
        / nullif(max(age_value) OVER () - min(age_value) OVER (), 0), 0.5) AS age_scaled,
    coalesce((hour_value - min(hour_value) OVER ())
        / nullif(max(hour_value) OVER () - min(hour_value) OVER (), 0), 0.5) AS hour_scaled,
    coalesce((weekday_value - min(weekday_value) OVER ())
        / nullif(max(weekday_value) OVER () - min(weekday_value) OVER (), 0), 0.5) AS weekday_scaled,
    coalesce((month_value - min(month_value) OVER ())
        / nullif(max(month_value) OVER () - min(month_value) OVER (), 0), 0.5) AS month_scaled
FROM numbers

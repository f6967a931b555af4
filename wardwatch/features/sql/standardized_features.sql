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
    coalesce((seconds_value - avg(seconds_value) OVER ())
        / nullif(stddev_samp(seconds_value) OVER (), 0), 0) AS seconds_scaled,
    coalesce((age_value - avg(age_value) OVER ())
        / nullif(stddev_samp(age_value) OVER (), 0), 0) AS age_scaled,
    coalesce((hour_value - avg(hour_value) OVER ())
        / nullif(stddev_samp(hour_value) OVER (), 0), 0) AS hour_scaled,
    coalesce((weekday_value - avg(weekday_value) OVER ())
        / nullif(stddev_samp(weekday_value) OVER (), 0), 0) AS weekday_scaled,
    coalesce((month_value - avg(month_value) OVER ())
        / nullif(stddev_samp(month_value) OVER (), 0), 0) AS month_scaled
FROM numbers

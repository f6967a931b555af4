SELECT row_no, event_type, floor(epoch(event_time))::BIGINT AS unix_seconds, event_location, severity, details, is_anomaly,
    (DATE '2025-04-01' - event_time::DATE)::INT AS days_since_event, hour(event_time)::INT AS hour_of_day,
    (dayofweek(event_time) + 1)::INT AS day_of_week, month(event_time)::INT AS month_no
FROM labelled_events

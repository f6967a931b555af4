WITH stacked AS (
    SELECT unnest(['unix_seconds', 'hour_of_day', 'severity_level', 'is_anomaly']) AS feature_name,
        unnest([floor(epoch(event_time)), hour(event_time), list_position(['low', 'medium', 'high'], severity),
            is_anomaly]) AS x
    FROM labelled_events
)
SELECT feature_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_dev, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median_value, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM (SELECT unnest(['unix_seconds', 'hour_of_day', 'severity_level', 'is_anomaly']) AS feature_name)
LEFT JOIN stacked USING (feature_name)
GROUP BY feature_name

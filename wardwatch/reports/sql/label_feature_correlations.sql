WITH used AS (
    SELECT * FROM labelled_events
    WHERE is_anomaly IN (0, 1) AND event_time IS NOT NULL AND severity IN ('low', 'medium', 'high')
    -- A row of nulls changes no correlation, but keeps the thirteen fixed features listed when no row is used.
    UNION ALL BY NAME SELECT NULL AS is_anomaly
), features AS (
    SELECT 'Severity' AS feature_name, (list_position(['low', 'medium', 'high'], severity) - 1)::DOUBLE AS x, is_anomaly
    FROM used
    UNION ALL
    SELECT unnest(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec']),
        unnest(list_transform(
            list_transform(range(12), lambda i: abs((dayofyear(event_time) - 1) / 364 - i / 12)),
            lambda a: exp(-pow(12 * least(a, 1 - a), 2)))), is_anomaly
    FROM used
    UNION ALL
    SELECT 'EventType_' || value, (event_type IS NOT DISTINCT FROM value)::INT, is_anomaly
    FROM (SELECT *, unnest((SELECT list(DISTINCT event_type) FROM used)) AS value FROM used)
    UNION ALL
    SELECT 'Location_' || value, (event_location IS NOT DISTINCT FROM value)::INT, is_anomaly
    FROM (SELECT *, unnest((SELECT list(DISTINCT event_location) FROM used)) AS value FROM used)
), correlations AS (
    SELECT feature_name, CASE WHEN isfinite(corr(x, is_anomaly)) THEN corr(x, is_anomaly) END AS correlation
    FROM features
    WHERE feature_name IS NOT NULL
    GROUP BY feature_name
)
SELECT *, (row_number() OVER (ORDER BY correlation::DECIMAL(14, 12) DESC NULLS LAST, feature_name))::INT AS rank_no
FROM correlations

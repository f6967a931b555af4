WITH used AS (
    SELECT *, count(*) OVER (PARTITION BY event_type) AS type_rows,
        count(*) OVER (PARTITION BY event_location) AS location_rows, count(*) OVER (PARTITION BY severity) AS severity_rows
    FROM labelled_events
    WHERE is_anomaly IN (0, 1) AND event_type IS NOT NULL AND event_location IS NOT NULL AND severity IS NOT NULL
), points AS (
    SELECT is_anomaly, dense_rank() OVER (ORDER BY type_rows DESC, event_type) AS x,
        dense_rank() OVER (ORDER BY location_rows DESC, event_location) AS y,
        dense_rank() OVER (ORDER BY severity_rows DESC, severity) AS z
    FROM used
), sums AS (
    SELECT is_anomaly, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(z) AS sz, sum(x * x + y * y + z * z) AS squares
    FROM points
    GROUP BY is_anomaly
), distances AS (
    SELECT p.is_anomaly, own.n,
        (own.n * (x * x + y * y + z * z) - 2 * (x * own.sx + y * own.sy + z * own.sz) + own.squares) / (own.n - 1) AS a,
        (far.n * (x * x + y * y + z * z) - 2 * (x * far.sx + y * far.sy + z * far.sz) + far.squares) / far.n AS b
    FROM points p JOIN sums own USING (is_anomaly) LEFT JOIN sums far ON far.is_anomaly = 1 - p.is_anomaly
)
SELECT is_anomaly, count(*) AS event_count,
    avg(CASE WHEN b IS NULL THEN NULL WHEN n = 1 OR greatest(a, b) = 0 THEN 0 ELSE (b - a) / greatest(a, b) END)
        AS mean_silhouette
FROM distances
GROUP BY is_anomaly

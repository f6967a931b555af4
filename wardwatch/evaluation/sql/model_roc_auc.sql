WITH cases AS (
    SELECT * FROM past_model_scores WHERE is_anomaly IN (0, 1) AND isfinite(score)
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_version ORDER BY score)
        + (count(*) OVER (PARTITION BY model_version, score) - 1) / 2 AS mid_rank
    FROM cases
), versions AS (
    SELECT model_version, count(*) FILTER (is_anomaly = 1) AS positives, count(*) FILTER (is_anomaly = 0) AS negatives,
        (sum(mid_rank * is_anomaly) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc,
        avg(((score > 0.5) = (is_anomaly = 1))::INT) AS accuracy
    FROM ranked
    GROUP BY model_version
)
SELECT model_version, positives, negatives, roc_auc FROM versions

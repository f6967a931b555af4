WITH cases AS (
    SELECT * FROM past_model_scores WHERE is_anomaly IN (0, 1) AND isfinite(score)
)
SELECT model_version,
    count(*) FILTER (is_anomaly = 1 AND score > 0.5) AS true_pos,
    count(*) FILTER (is_anomaly = 0 AND score > 0.5) AS false_pos,
    count(*) FILTER (is_anomaly = 1 AND score <= 0.5) AS false_neg,
    count(*) FILTER (is_anomaly = 0 AND score <= 0.5) AS true_neg,
    true_pos + false_neg AS anomaly_count,
    (true_pos + true_neg) / count(*) AS accuracy,
    true_pos / nullif(true_pos + false_pos, 0) AS precision_rate,
    true_pos / nullif(anomaly_count, 0) AS recall_rate,
    false_neg / nullif(anomaly_count, 0) AS missed_rate,
    2 * true_pos / nullif(2 * true_pos + false_pos + false_neg, 0) AS f1
FROM cases
GROUP BY model_version

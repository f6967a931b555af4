WITH RECURSIVE cases AS (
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
), queue AS (
    SELECT *, row_number() OVER (ORDER BY model_version) AS turn FROM versions WHERE roc_auc IS NOT NULL
), decided AS (
    SELECT turn, {'version': model_version, 'roc_auc': roc_auc, 'accuracy': accuracy} AS live FROM queue WHERE turn = 1
    UNION ALL
    SELECT queue.turn, if(roc_auc > live.roc_auc AND accuracy > live.accuracy,
        {'version': model_version, 'roc_auc': roc_auc, 'accuracy': accuracy}, live)
    FROM decided JOIN queue ON queue.turn = decided.turn + 1
)
SELECT model_version, roc_auc, accuracy, live.version = model_version AS promoted, live.version AS live_version
FROM queue JOIN decided USING (turn)

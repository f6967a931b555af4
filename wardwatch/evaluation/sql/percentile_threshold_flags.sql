SELECT model_version, case_id, score, quantile_cont(score, 0.95) OVER (PARTITION BY model_version) AS threshold
FROM past_model_scores
WHERE isfinite(score)
QUALIFY score > threshold + 1e-15

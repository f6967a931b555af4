WITH cases AS (
    SELECT * FROM past_model_scores WHERE is_anomaly IN (0, 1) AND isfinite(score)
), estimates AS (
    SELECT *, unnest(['prediction', 'score']) AS basis, unnest([(score > 0.5)::DOUBLE, score]) AS estimate FROM cases
)
SELECT model_version, basis, count(*) AS case_count, avg(abs(estimate - is_anomaly)) AS mae,
    avg(pow(estimate - is_anomaly, 2)) AS mse, 1 - mse / nullif(var_pop(is_anomaly), 0) AS r_squared
FROM estimates
GROUP BY model_version, basis

-- Reference SQL (DuckDB) for ols_metrics; runs after the shared CTE chain.
SELECT p.activation_type, p.split, count(*)::BIGINT AS n, avg(abs(p.error)) AS mae,
       avg(p.error * p.error) AS mse, sqrt(avg(p.error * p.error)) AS rmse,
       CASE WHEN sum((p.actual - g.mean_actual) * (p.actual - g.mean_actual)) = 0 THEN NULL
            ELSE 1 - sum(p.error * p.error) / sum((p.actual - g.mean_actual) * (p.actual - g.mean_actual)) END AS r2
FROM ols_pred p
JOIN (SELECT activation_type, split, avg(actual) AS mean_actual FROM ols_pred GROUP BY activation_type, split) g
  ON g.activation_type = p.activation_type AND g.split = p.split
GROUP BY p.activation_type, p.split

-- Reference SQL (DuckDB) for actual_vs_predicted; runs after the shared CTE chain.
SELECT activation_type, week, split, 'actual' AS line, CAST(actual AS DOUBLE) AS value FROM ols_pred
UNION ALL
SELECT activation_type, week, split, 'predicted' AS line, predicted AS value FROM ols_pred

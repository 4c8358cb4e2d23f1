-- Reference SQL (DuckDB) for ols_predictions; runs after the shared CTE chain.
SELECT activation_type, week, split, actual, predicted, error FROM ols_pred

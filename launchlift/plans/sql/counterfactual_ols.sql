-- Reference SQL (DuckDB) for counterfactual_ols; runs after the shared CTE chain.
SELECT activation_type, week, actual, predicted FROM cf

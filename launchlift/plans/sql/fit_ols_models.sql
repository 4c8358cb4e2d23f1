-- Reference SQL (DuckDB) for fit_ols_models; runs after the shared CTE chain.
SELECT activation_type, n_obs, slope, intercept, train_end FROM ols_model

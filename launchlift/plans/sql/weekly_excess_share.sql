-- Reference SQL (DuckDB) for weekly_excess_share; runs after the shared CTE chain.
SELECT activation_type, week, actual, predicted_rounded, excess, share FROM shares

-- Reference SQL (DuckDB) for activation_series; runs after the shared CTE chain.
SELECT activation_type, week, managed, organic FROM series

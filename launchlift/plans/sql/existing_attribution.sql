-- Reference SQL (DuckDB) for existing_attribution; runs after the shared CTE chain.
SELECT week, existing_volume, existing_cum_volume, existing_lift, existing_inc FROM report_ols

-- Reference SQL (DuckDB) for new_attribution; runs after the shared CTE chain.
SELECT week, new_volume, new_cum_volume, new_cf, new_addl, new_inc_cf, new_inc_addl FROM report_ols

-- Reference SQL (DuckDB) for converted_attribution; runs after the shared CTE chain.
SELECT week, converted_volume, converted_cum_volume, converted_lift, converted_cf, converted_addl, converted_inc_cf, converted_inc_addl FROM report_ols

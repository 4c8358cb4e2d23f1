-- Reference SQL (DuckDB) for incrementality_report_ols; runs after the shared CTE chain.
SELECT *, cum_observed - cum_inc AS cum_baseline, CAST(cum_inc AS DOUBLE) / 713894 AS progress
FROM report_ols

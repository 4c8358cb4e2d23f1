-- Reference SQL (DuckDB) for weekly_cohort_volume_end_of_day; runs after the shared CTE chain.
SELECT cohort, week, volume, cum_volume FROM cum_volumes WHERE cohort IN ('converted', 'new') AND cutoff = 'end'

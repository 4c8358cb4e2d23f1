-- Reference SQL (DuckDB) for weekly_existing_volume; runs after the shared CTE chain.
SELECT week_num, year_num, week, weeks_since_launch, volume, cum_volume FROM cum_volumes WHERE cohort = 'existing'

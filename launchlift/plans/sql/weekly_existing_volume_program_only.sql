-- Reference SQL (DuckDB) for weekly_existing_volume_program_only; runs after the shared CTE chain.
SELECT CAST(week(week) AS INTEGER) AS week_num, CAST(isoyear(week) AS INTEGER) AS year_num, week,
       CAST((week - DATE '2025-08-04') / 7 AS BIGINT) AS weeks_since_launch, volume::BIGINT AS volume,
       sum(volume) OVER (ORDER BY week ROWS UNBOUNDED PRECEDING)::BIGINT AS cum_volume
FROM vol_existing_program

-- Reference SQL (DuckDB) for series_positions; runs after the shared CTE chain.
SELECT activation_type, week,
       (row_number() OVER (PARTITION BY activation_type ORDER BY week) - 1)::BIGINT AS step,
       count(*) FILTER (WHERE week < DATE '2025-08-04') OVER (PARTITION BY activation_type)::BIGINT AS pre_launch_weeks
FROM series

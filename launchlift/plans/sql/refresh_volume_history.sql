-- Reference SQL (DuckDB) for refresh_volume_history; runs after the shared CTE chain.
SELECT DISTINCT week, week_num, year_num, cohort, volume FROM volume_history
WHERE NOT coalesce(week BETWEEN DATE '2025-09-01' AND DATE '2025-12-29', false)
UNION ALL
SELECT week, week_num, year_num, cohort, volume FROM cum_volumes
WHERE cutoff = 'start' AND week BETWEEN DATE '2025-09-01' AND DATE '2025-12-29'

-- Reference SQL (DuckDB) for seasonal_share; runs after the shared CTE chain.
SELECT week_num, volume, CAST(volume AS DOUBLE) / sum(volume) OVER () AS share FROM (
  SELECT CAST(week(CAST(requested_at AS DATE)) AS INTEGER) AS week_num, count(DISTINCT activity_id) AS volume
  FROM activities
  WHERE status = 'finished' AND is_concierge = false AND payment IS NOT NULL AND is_program
    AND CAST(requested_at AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
  GROUP BY 1)

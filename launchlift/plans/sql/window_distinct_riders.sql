-- Reference SQL (DuckDB) for window_distinct_riders; runs after the shared CTE chain.
SELECT count(DISTINCT ma.activity_id) AS rides
FROM ma JOIN ec ON ec.entity_id = ma.entity_id
WHERE ec.cohort = 'new' AND ec.main_program_class = 'managed'
  AND ec.main_activated_at BETWEEN TIMESTAMP '2025-08-04 00:00:00' AND TIMESTAMP '2026-01-04 00:00:00'
  AND CAST(ma.requested_at AS DATE) BETWEEN DATE '2025-12-29' AND DATE '2026-01-04'

-- Reference SQL (DuckDB) for weekly_subcohort_volume; runs after the shared CTE chain.
SELECT ec.subcohort, CAST(date_trunc('week', ma.requested_at) AS DATE) AS week,
       count(DISTINCT ma.activity_id) AS rides, count(DISTINCT ma.entity_id) AS riders
FROM ma JOIN ec ON ec.entity_id = ma.entity_id
WHERE CAST(ma.requested_at AS DATE) BETWEEN DATE '2025-08-04' AND DATE '2026-01-04'
GROUP BY 1, 2

-- Reference SQL (DuckDB) for excluded_program_activities; runs after the shared CTE chain.
SELECT activity_id, entity_id, ds, reason FROM (
  SELECT a.activity_id, a.entity_id, a.ds,
         CASE WHEN a.is_program IS NULL THEN 'null_program_flag'
              WHEN a.status IS DISTINCT FROM 'finished' THEN 'not_finished'
              WHEN a.is_concierge IS NULL OR a.is_concierge THEN 'concierge'
              WHEN a.payment IS NULL THEN 'no_payment'
              WHEN a.activity_id NOT IN (SELECT activity_id FROM ent_2025) THEN 'no_enterprise'
              WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.entity_id = a.entity_id) THEN 'no_user'
         END AS reason
  FROM (SELECT DISTINCT ON (activity_id) * FROM activities
        WHERE ds >= '2025-01-01' AND (is_program OR is_program IS NULL)) a)
WHERE reason IS NOT NULL

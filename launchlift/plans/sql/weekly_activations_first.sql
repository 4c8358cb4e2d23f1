-- Reference SQL (DuckDB) for weekly_activations_first; runs after the shared CTE chain.
SELECT week, program_class, activation_type, count(DISTINCT entity_id) AS activations
FROM lae_all WHERE rn_first = 1 GROUP BY week, program_class, activation_type

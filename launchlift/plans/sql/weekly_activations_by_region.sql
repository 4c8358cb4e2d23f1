-- Reference SQL (DuckDB) for weekly_activations_by_region; runs after the shared CTE chain.
SELECT r.region, l.week, l.program_class, l.activation_type, count(DISTINCT l.entity_id) AS activations
FROM lae l JOIN (SELECT DISTINCT entity_id, region FROM ma WHERE is_program) r ON r.entity_id = l.entity_id
GROUP BY r.region, l.week, l.program_class, l.activation_type

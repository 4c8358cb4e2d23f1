-- Reference SQL (DuckDB) for latest_activation_per_entity; runs after the shared CTE chain.
SELECT entity_id, profile_id, program_type, program_class, profile_activated_at, first_activity_at, activation_type, week FROM lae

-- Reference SQL (DuckDB) for entity_cohorts; runs after the shared CTE chain.
SELECT entity_id, main_profile_id, main_program_type, main_program_class, main_activated_at, signup_at, signup_after_launch, first_activated_at, cohort, subcohort FROM ec

-- Reference SQL (DuckDB) for most_used_profile; runs after the shared CTE chain.
SELECT entity_id, main_profile_id, main_program_type, rides FROM mu

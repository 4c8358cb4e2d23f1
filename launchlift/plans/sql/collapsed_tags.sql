-- Reference SQL (DuckDB) for collapsed_tags; runs after the shared CTE chain.
SELECT activity_id, profile_id, program_type FROM ct

-- Reference SQL (DuckDB) for profile_usage_counts; runs after the shared CTE chain.
SELECT entity_id, profile_id, program_type, rides FROM usage

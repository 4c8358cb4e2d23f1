-- Reference SQL (DuckDB) for ride_program_class; runs after the shared CTE chain.
SELECT activity_id, entity_id, profile_id, program_type, profile_activated_at, eligibility, program_class FROM rpc

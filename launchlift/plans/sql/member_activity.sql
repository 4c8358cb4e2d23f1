-- Reference SQL (DuckDB) for member_activity; runs after the shared CTE chain.
SELECT activity_id, entity_id, requested_at, region, is_program, ds FROM ma

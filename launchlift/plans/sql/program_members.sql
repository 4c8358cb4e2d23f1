-- Reference SQL (DuckDB) for program_members; runs after the shared CTE chain.
SELECT entity_id FROM members

-- Reference SQL (DuckDB) for entity_first_activation; runs after the shared CTE chain.
SELECT entity_id, first_activated_at FROM efa

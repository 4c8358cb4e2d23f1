-- Reference SQL (DuckDB) for profile_event_bounds; runs after the shared CTE chain.
SELECT profile_id, created_at, last_event_at FROM eb

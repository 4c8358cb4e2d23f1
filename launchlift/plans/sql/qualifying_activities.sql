-- Reference SQL (DuckDB) for qualifying_activities; runs after the shared CTE chain.
SELECT activity_id, entity_id, requested_at, region, payment, kind, ds FROM qa

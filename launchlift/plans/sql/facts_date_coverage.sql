-- Reference SQL (DuckDB) for facts_date_coverage; runs after the shared CTE chain.
SELECT min(CAST(ma.requested_at AS DATE)) AS min_day, max(CAST(ma.requested_at AS DATE)) AS max_day,
       count(DISTINCT ma.activity_id) AS rides
FROM ma WHERE ma.entity_id IN (SELECT entity_id FROM users)

-- Reference SQL (DuckDB) for weekly_distinct_riders_by_region; runs after the shared CTE chain.
SELECT CAST(date_trunc('week', requested_at) AS DATE) AS week, region, kind,
       count(DISTINCT entity_id) AS riders, count(DISTINCT activity_id) AS rides
FROM qa WHERE requested_at IS NOT NULL GROUP BY 1, 2, 3

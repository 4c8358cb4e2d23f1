-- Reference SQL (DuckDB) for repeated_source_rows; runs after the shared CTE chain.
SELECT 'activities' AS table_name, (SELECT count(*) FROM activities) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM activities)) AS distinct_rows, (SELECT count(*) FROM activities) - (SELECT count(*) FROM (SELECT DISTINCT * FROM activities)) AS repeated UNION ALL SELECT 'enterprise' AS table_name, (SELECT count(*) FROM enterprise) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM enterprise)) AS distinct_rows, (SELECT count(*) FROM enterprise) - (SELECT count(*) FROM (SELECT DISTINCT * FROM enterprise)) AS repeated UNION ALL SELECT 'tags' AS table_name, (SELECT count(*) FROM tags) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM tags)) AS distinct_rows, (SELECT count(*) FROM tags) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tags)) AS repeated UNION ALL SELECT 'financials' AS table_name, (SELECT count(*) FROM financials) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM financials)) AS distinct_rows, (SELECT count(*) FROM financials) - (SELECT count(*) FROM (SELECT DISTINCT * FROM financials)) AS repeated UNION ALL SELECT 'users' AS table_name, (SELECT count(*) FROM users) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM users)) AS distinct_rows, (SELECT count(*) FROM users) - (SELECT count(*) FROM (SELECT DISTINCT * FROM users)) AS repeated UNION ALL SELECT 'profile_events' AS table_name, (SELECT count(*) FROM profile_events) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM profile_events)) AS distinct_rows, (SELECT count(*) FROM profile_events) - (SELECT count(*) FROM (SELECT DISTINCT * FROM profile_events)) AS repeated UNION ALL SELECT 'orgs' AS table_name, (SELECT count(*) FROM orgs) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM orgs)) AS distinct_rows, (SELECT count(*) FROM orgs) - (SELECT count(*) FROM (SELECT DISTINCT * FROM orgs)) AS repeated UNION ALL SELECT 'lifts' AS table_name, (SELECT count(*) FROM lifts) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM lifts)) AS distinct_rows, (SELECT count(*) FROM lifts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lifts)) AS repeated UNION ALL SELECT 'volume_history' AS table_name, (SELECT count(*) FROM volume_history) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM volume_history)) AS distinct_rows, (SELECT count(*) FROM volume_history) - (SELECT count(*) FROM (SELECT DISTINCT * FROM volume_history)) AS repeated

-- Reference SQL (DuckDB) for source_date_coverage; runs after the shared CTE chain.
SELECT 'activities' AS table_name, min(ds) AS min_ds, max(ds) AS max_ds, count(*) AS row_count FROM activities
UNION ALL SELECT 'enterprise', min(ds), max(ds), count(*) FROM enterprise
UNION ALL SELECT 'tags', min(ds), max(ds), count(*) FROM tags
UNION ALL SELECT 'financials', min(ds), max(ds), count(*) FROM financials
UNION ALL SELECT 'profile_events', min(ds), max(ds), count(*) FROM profile_events

-- Reference SQL (DuckDB) for column_profile_activities; runs after the shared CTE chain.
SELECT 'activity_id' AS column_name, count(*) AS row_count, count(activity_id) AS non_null FROM activities UNION ALL SELECT 'entity_id' AS column_name, count(*) AS row_count, count(entity_id) AS non_null FROM activities UNION ALL SELECT 'requested_at' AS column_name, count(*) AS row_count, count(requested_at) AS non_null FROM activities UNION ALL SELECT 'region' AS column_name, count(*) AS row_count, count(region) AS non_null FROM activities UNION ALL SELECT 'status' AS column_name, count(*) AS row_count, count(status) AS non_null FROM activities UNION ALL SELECT 'is_concierge' AS column_name, count(*) AS row_count, count(is_concierge) AS non_null FROM activities UNION ALL SELECT 'payment' AS column_name, count(*) AS row_count, count(payment) AS non_null FROM activities UNION ALL SELECT 'is_program' AS column_name, count(*) AS row_count, count(is_program) AS non_null FROM activities UNION ALL SELECT 'ds' AS column_name, count(*) AS row_count, count(ds) AS non_null FROM activities

-- Reference SQL (DuckDB) for append_lifts_distinct; runs after the shared CTE chain.
SELECT DISTINCT week_num, year_num, week, existing_lift, converted_lift, entered_at FROM lifts

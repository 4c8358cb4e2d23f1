-- Reference SQL (DuckDB) for upsert_lifts; runs after the shared CTE chain.
SELECT week_num, year_num, week, existing_lift, converted_lift, entered_at FROM lifts_resolved

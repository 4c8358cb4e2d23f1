-- Reference SQL (DuckDB) for cohort_member_counts; runs after the shared CTE chain.
SELECT cohort, subcohort, count(DISTINCT entity_id) AS members FROM ec GROUP BY cohort, subcohort

-- Reference SQL (DuckDB) for profile_first_activation; runs after the shared CTE chain.
SELECT profile_id, activated_at, org_id, eligibility FROM pfa

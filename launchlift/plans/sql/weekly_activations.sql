-- Reference SQL (DuckDB) for weekly_activations; runs after the shared CTE chain.
SELECT week, program_class, activation_type, activations FROM wa

-- Reference SQL (DuckDB) for activation_control_totals; runs after the shared CTE chain.
SELECT s.activation_type, s.weeks, s.managed_total, s.organic_total,
       coalesce(l.long_managed, 0)::BIGINT AS long_managed, coalesce(l.long_organic, 0)::BIGINT AS long_organic
FROM (SELECT activation_type, count(*) AS weeks, sum(managed)::BIGINT AS managed_total, sum(organic)::BIGINT AS organic_total
      FROM series GROUP BY activation_type) s
LEFT JOIN (SELECT activation_type,
                  sum(activations) FILTER (WHERE program_class = 'managed') AS long_managed,
                  sum(activations) FILTER (WHERE program_class = 'organic') AS long_organic
           FROM wa_dated GROUP BY activation_type) l ON l.activation_type = s.activation_type

-- Reference SQL (DuckDB) for estimate_lifts; runs after the shared CTE chain.
SELECT week, cohort, managed_riders, organic_riders, lift,
       (1 + lift) * exp(-1.96 * s) - 1 AS lower, (1 + lift) * exp(1.96 * s) - 1 AS upper
FROM (
  SELECT week, cohort, managed_riders, organic_riders, s,
         CASE WHEN least(am, bm, ao, bo) > 0 THEN (am / bm) / (ao / bo) - 1 END AS lift
  FROM (
    SELECT week, cohort,
           count(*) FILTER (main_program_class = 'managed') AS managed_riders,
           count(*) FILTER (main_program_class = 'organic') AS organic_riders,
           max(a_sum) FILTER (main_program_class = 'managed') AS am, max(b_sum) FILTER (main_program_class = 'managed') AS bm,
           max(a_sum) FILTER (main_program_class = 'organic') AS ao, max(b_sum) FILTER (main_program_class = 'organic') AS bo,
           sqrt(sum(CASE WHEN a_sum > 0 AND b_sum > 0 THEN (a / a_sum - b / b_sum) ** 2 END)) AS s
    FROM (
      SELECT *, sum(a) OVER class AS a_sum, sum(b) OVER class AS b_sum
      FROM (
        SELECT w.week, c.cohort, r.entity_id, r.main_program_class,
               (SELECT count(*) FROM ma WHERE ma.entity_id = r.entity_id
                AND CAST(ma.requested_at AS DATE) BETWEEN w.week AND w.week + 6)::DOUBLE AS a,
               (SELECT count(*) FROM ma WHERE ma.entity_id = r.entity_id
                AND CAST(ma.requested_at AS DATE) BETWEEN DATE '2025-01-06' AND DATE '2025-08-03') / 30.0::DOUBLE AS b
        FROM (SELECT CAST(unnest(generate_series(DATE '2025-08-04', DATE '2025-12-29', INTERVAL 7 DAY)) AS DATE) AS week) w
        CROSS JOIN (VALUES ('existing'), ('converted')) c(cohort)
        LEFT JOIN ec r ON r.cohort = c.cohort AND r.main_program_class IN ('managed', 'organic')
                      AND w.week > CAST(r.first_activated_at AS DATE)
      )
      WINDOW class AS (PARTITION BY week, cohort, main_program_class)
    )
    GROUP BY week, cohort
  )
)

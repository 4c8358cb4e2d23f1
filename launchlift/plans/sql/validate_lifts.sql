-- Reference SQL (DuckDB) for validate_lifts; runs after the shared CTE chain.
SELECT DISTINCT week_num, year_num, week, existing_lift, converted_lift, entered_at, 'bad_week' AS reason
FROM lifts
WHERE NOT coalesce(isodow(week) = 1 AND week_num = week(week) AND year_num = isoyear(week), false)
UNION ALL
SELECT week_num, year_num, week, existing_lift, converted_lift, entered_at,
       CASE WHEN entered_at < latest THEN 'superseded' ELSE 'conflict' END AS reason
FROM lifts_ranked WHERE rn > 1

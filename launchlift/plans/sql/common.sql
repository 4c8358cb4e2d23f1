-- Shared CTE chain of the reference SQL (DuckDB dialect) over views named
-- after the source tables.  Parameters are the default study: launch
-- 2025-08-04, activity start 2025-01-01, activation start 2021-05-01, events
-- from 2017-01-01, legacy cutoff 2021-08-12, report end 2026-01-04.
qa AS (
  SELECT DISTINCT ON (activity_id)
         activity_id, entity_id, requested_at, region, payment,
         CASE WHEN is_program THEN 'program' ELSE 'personal' END AS kind, ds
  FROM activities
  WHERE ds >= '2025-01-01' AND status = 'finished' AND is_concierge = false
    AND payment IS NOT NULL AND is_program IS NOT NULL
),
ent_2025 AS (SELECT DISTINCT activity_id FROM enterprise WHERE ds >= '2025-01-01'),
prog AS (
  SELECT * FROM qa
  WHERE kind = 'program' AND activity_id IN (SELECT activity_id FROM ent_2025)
),
members AS (SELECT DISTINCT entity_id FROM prog),
ma AS (
  SELECT activity_id, entity_id, requested_at, region, true AS is_program, ds FROM prog
  UNION ALL
  SELECT activity_id, entity_id, requested_at, region, false AS is_program, ds FROM qa
  WHERE kind = 'personal' AND entity_id IN (SELECT entity_id FROM members)
),
ct AS (
  SELECT activity_id, min(profile_id) AS profile_id, min(program_type) AS program_type
  FROM tags WHERE ds >= '2025-01-01' GROUP BY activity_id
),
tagged AS (
  SELECT ma.activity_id, ma.entity_id, ct.profile_id, ct.program_type
  FROM ma LEFT JOIN ct ON ct.activity_id = ma.activity_id
  WHERE ma.is_program
),
usage AS (
  SELECT entity_id, profile_id, program_type, count(DISTINCT activity_id) AS rides
  FROM tagged GROUP BY entity_id, profile_id, program_type
),
mu AS (
  SELECT entity_id, profile_id AS main_profile_id, program_type AS main_program_type, rides
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY entity_id
      ORDER BY rides DESC, profile_id ASC NULLS LAST, program_type ASC NULLS LAST) AS rn
    FROM usage)
  WHERE rn = 1
),
eb AS (
  SELECT profile_id, min(occurred_at) AS created_at, max(occurred_at) AS last_event_at
  FROM profile_events WHERE ds >= '2017-01-01' GROUP BY profile_id
),
pairs AS (
  SELECT t.profile_id, e.activity_id, e.org_id, e.requested_at
  FROM tags t JOIN enterprise e ON e.activity_id = t.activity_id
  WHERE t.ds >= '2021-05-01' AND e.ds >= '2021-05-01' AND e.status = 'finished'
    AND t.profile_id IS NOT NULL
    AND e.entity_id IN (SELECT entity_id FROM members)
),
pfa AS (
  SELECT p.profile_id, p.activated_at, p.org_id, o.eligibility
  FROM (
    SELECT profile_id, min(requested_at) AS activated_at,
           (array_agg(org_id ORDER BY requested_at, activity_id, org_id ASC NULLS LAST)
              FILTER (WHERE requested_at IS NOT NULL))[1] AS org_id
    FROM pairs GROUP BY profile_id) p
  LEFT JOIN orgs o ON o.org_id = p.org_id
),
efa AS (
  SELECT m.entity_id, f.first_activated_at
  FROM members m LEFT JOIN (
    SELECT entity_id, min(requested_at) AS first_activated_at FROM activities
    WHERE ds >= '2021-05-01' AND status = 'finished' AND is_concierge = false
      AND payment IS NOT NULL AND is_program
    GROUP BY entity_id) f ON f.entity_id = m.entity_id
),
rpc AS (
  SELECT t.activity_id, t.entity_id, t.profile_id, t.program_type,
         p.activated_at AS profile_activated_at, p.eligibility,
         CASE
           WHEN t.program_type IS NULL AND p.activated_at < TIMESTAMP '2021-08-12 00:00:00' THEN 'legacy'
           WHEN t.program_type IS NULL AND p.activated_at >= TIMESTAMP '2021-08-12 00:00:00' THEN 'organic'
           WHEN t.program_type IN ('autopay', 'manual expense') AND p.eligibility = 'Eligible' THEN 'managed'
           WHEN t.program_type IN ('autopay', 'manual expense') THEN 'organic'
           WHEN t.program_type = 'organic' THEN 'organic'
           ELSE t.program_type
         END AS program_class
  FROM tagged t LEFT JOIN pfa p ON p.profile_id = t.profile_id
),
ec_base AS (
  SELECT m.entity_id, mu.main_profile_id, mu.main_program_type,
         CASE
           WHEN mu.main_program_type IS NULL AND pm.activated_at < TIMESTAMP '2021-08-12 00:00:00' THEN 'legacy'
           WHEN mu.main_program_type IS NULL AND pm.activated_at >= TIMESTAMP '2021-08-12 00:00:00' THEN 'organic'
           WHEN mu.main_program_type IN ('autopay', 'manual expense') AND pm.eligibility = 'Eligible' THEN 'managed'
           WHEN mu.main_program_type IN ('autopay', 'manual expense') THEN 'organic'
           WHEN mu.main_program_type = 'organic' THEN 'organic'
           ELSE mu.main_program_type
         END AS main_program_class,
         pm.activated_at AS main_activated_at, u.signup_at,
         coalesce(u.signup_at >= TIMESTAMP '2025-08-04 00:00:00', false) AS signup_after_launch,
         f.first_activated_at
  FROM members m
  JOIN users u ON u.entity_id = m.entity_id
  LEFT JOIN mu ON mu.entity_id = m.entity_id
  LEFT JOIN pfa pm ON pm.profile_id = mu.main_profile_id
  LEFT JOIN efa f ON f.entity_id = m.entity_id
),
ec_cohort AS (
  SELECT *,
         CASE
           WHEN first_activated_at IS NULL THEN 'unknown'
           WHEN first_activated_at >= TIMESTAMP '2025-08-04 00:00:00' AND NOT signup_after_launch THEN 'converted'
           WHEN first_activated_at >= TIMESTAMP '2025-08-04 00:00:00' THEN 'new'
           ELSE 'existing'
         END AS cohort
  FROM ec_base
),
ec AS (
  SELECT entity_id, main_profile_id, main_program_type, main_program_class, main_activated_at,
         signup_at, signup_after_launch, first_activated_at, cohort,
         CASE WHEN cohort <> 'unknown' AND main_program_class IN ('managed', 'organic')
              THEN cohort || '-' || main_program_class ELSE 'unknown' END AS subcohort
  FROM ec_cohort
),
cand AS (SELECT DISTINCT entity_id, profile_id, program_type, program_class, profile_activated_at FROM rpc),
lae_ranked AS (
  SELECT c.*, u.first_activity_at,
         row_number() OVER (PARTITION BY c.entity_id
           ORDER BY c.profile_activated_at DESC NULLS LAST, c.profile_id ASC NULLS LAST,
                    c.program_type ASC NULLS LAST, c.program_class ASC NULLS LAST) AS rn_latest,
         row_number() OVER (PARTITION BY c.entity_id
           ORDER BY c.profile_activated_at ASC NULLS LAST, c.profile_id ASC NULLS LAST,
                    c.program_type ASC NULLS LAST, c.program_class ASC NULLS LAST) AS rn_first
  FROM cand c JOIN users u ON u.entity_id = c.entity_id
),
lae_all AS (
  SELECT *,
         CASE WHEN profile_activated_at >= first_activity_at + INTERVAL 24 HOUR THEN 'PP' ELSE 'NP' END AS activation_type,
         CAST(date_trunc('week', profile_activated_at) AS DATE) AS week
  FROM lae_ranked
),
lae AS (
  SELECT entity_id, profile_id, program_type, program_class, profile_activated_at,
         first_activity_at, activation_type, week
  FROM lae_all WHERE rn_latest = 1
),
wa AS (
  SELECT week, program_class, activation_type, count(DISTINCT entity_id) AS activations
  FROM lae GROUP BY week, program_class, activation_type
),
wa_dated AS (SELECT * FROM wa WHERE week IS NOT NULL AND week <= DATE '2025-12-29'),
series_bounds AS (SELECT activation_type, min(week) AS first_week FROM wa_dated GROUP BY activation_type),
series_weeks AS (
  SELECT activation_type,
         CAST(unnest(generate_series(CAST(first_week AS TIMESTAMP), TIMESTAMP '2025-12-29', INTERVAL 7 DAY)) AS DATE) AS week
  FROM series_bounds
),
series AS (
  SELECT w.activation_type, w.week,
         coalesce((SELECT sum(activations) FROM wa_dated d WHERE d.activation_type = w.activation_type
                   AND d.week = w.week AND d.program_class = 'managed'), 0)::BIGINT AS managed,
         coalesce((SELECT sum(activations) FROM wa_dated d WHERE d.activation_type = w.activation_type
                   AND d.week = w.week AND d.program_class = 'organic'), 0)::BIGINT AS organic
  FROM series_weeks w
),
ols_sums AS (
  SELECT activation_type, count(*)::HUGEINT AS n, sum(organic)::HUGEINT AS sx, sum(managed)::HUGEINT AS sy,
         sum(organic::HUGEINT * organic)::HUGEINT AS sxx, sum(organic::HUGEINT * managed)::HUGEINT AS sxy,
         max(week) AS train_end
  FROM series WHERE week <= DATE '2025-08-04' GROUP BY activation_type
),
ols_slope AS (
  SELECT *, CASE WHEN n * sxx - sx * sx = 0 THEN 0.0
                 ELSE CAST(n * sxy - sx * sy AS DOUBLE) / CAST(n * sxx - sx * sx AS DOUBLE) END AS slope
  FROM ols_sums
),
ols_model AS (
  SELECT activation_type, CAST(n AS BIGINT) AS n_obs, slope,
         (CAST(sy AS DOUBLE) - slope * CAST(sx AS DOUBLE)) / CAST(n AS DOUBLE) AS intercept, train_end
  FROM ols_slope
),
ols_pred AS (
  SELECT s.activation_type, s.week,
         CASE WHEN s.week <= DATE '2025-08-04' THEN 'train' ELSE 'test' END AS split,
         s.managed AS actual, m.intercept + m.slope * s.organic AS predicted,
         s.managed - (m.intercept + m.slope * s.organic) AS error
  FROM series s JOIN ols_model m ON m.activation_type = s.activation_type
),
cf AS (
  SELECT activation_type, week, actual, predicted FROM ols_pred
  WHERE week BETWEEN DATE '2025-08-04' AND DATE '2025-12-29'
),
excess AS (
  SELECT activation_type, week, actual, CAST(round_even(predicted, 0) AS BIGINT) AS predicted_rounded,
         greatest(actual - CAST(round_even(predicted, 0) AS BIGINT), 0) AS excess
  FROM cf
),
shares AS (
  SELECT *, CASE WHEN actual = 0 THEN NULL ELSE CAST(excess AS DOUBLE) / actual END AS share FROM excess
),
spine AS (
  SELECT CAST(unnest(generate_series(TIMESTAMP '2025-08-04', TIMESTAMP '2025-12-29', INTERVAL 7 DAY)) AS DATE) AS week
),
managed_rides AS (
  SELECT ma.activity_id, ma.requested_at, ma.is_program, ec.cohort, ec.main_activated_at
  FROM ma JOIN ec ON ec.entity_id = ma.entity_id
  WHERE ec.main_program_class = 'managed'
),
vol_existing AS (
  SELECT s.week, count(DISTINCT r.activity_id) AS volume
  FROM spine s LEFT JOIN managed_rides r
    ON r.cohort = 'existing'
   AND CAST(r.requested_at AS DATE) BETWEEN s.week AND s.week + 6
   AND CAST(r.requested_at AS DATE) <= DATE '2026-01-04'
  GROUP BY s.week
),
vol_existing_program AS (
  SELECT s.week, count(DISTINCT r.activity_id) AS volume
  FROM spine s LEFT JOIN managed_rides r
    ON r.cohort = 'existing' AND r.is_program
   AND CAST(r.requested_at AS DATE) BETWEEN s.week AND s.week + 6
   AND CAST(r.requested_at AS DATE) <= DATE '2026-01-04'
  GROUP BY s.week
),
vol_activated AS (
  SELECT s.week, c.cohort, k.cutoff, count(DISTINCT r.activity_id) AS volume
  FROM spine s
  CROSS JOIN (VALUES ('converted'), ('new')) c(cohort)
  CROSS JOIN (VALUES ('start'), ('end')) k(cutoff)
  LEFT JOIN managed_rides r
    ON r.cohort = c.cohort
   AND CAST(r.requested_at AS DATE) BETWEEN s.week AND s.week + 6
   AND r.main_activated_at >= TIMESTAMP '2025-08-04 00:00:00'
   AND ((k.cutoff = 'start' AND r.main_activated_at <= CAST(s.week + 6 AS TIMESTAMP))
     OR (k.cutoff = 'end' AND r.main_activated_at < CAST(s.week + 7 AS TIMESTAMP)))
  GROUP BY s.week, c.cohort, k.cutoff
),
weekly_volumes AS (
  SELECT s.week, 'existing' AS cohort, 'start' AS cutoff, v.volume FROM spine s JOIN vol_existing v USING (week)
  UNION ALL SELECT week, cohort, cutoff, volume FROM vol_activated
),
cum_volumes AS (
  SELECT week, cohort, cutoff, volume::BIGINT AS volume,
         sum(volume) OVER (PARTITION BY cohort, cutoff ORDER BY week ROWS UNBOUNDED PRECEDING)::BIGINT AS cum_volume,
         CAST(week(week) AS INTEGER) AS week_num, CAST(isoyear(week) AS INTEGER) AS year_num,
         CAST((week - DATE '2025-08-04') / 7 AS BIGINT) AS weeks_since_launch
  FROM weekly_volumes
),
lifts_valid AS (
  SELECT DISTINCT week_num, year_num, week, existing_lift, converted_lift, entered_at FROM lifts
  WHERE isodow(week) = 1 AND week_num = week(week) AND year_num = isoyear(week)
),
lifts_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY week ORDER BY entered_at DESC,
              existing_lift DESC NULLS LAST, converted_lift DESC NULLS LAST) AS rn,
         max(entered_at) OVER (PARTITION BY week) AS latest
  FROM lifts_valid
),
lifts_resolved AS (
  SELECT week_num, year_num, week, existing_lift, converted_lift, entered_at FROM lifts_ranked WHERE rn = 1
),
report_inputs AS (
  SELECT e.week_num, e.year_num, e.week, e.weeks_since_launch,
         e.volume AS existing_volume, e.cum_volume AS existing_cum_volume,
         c.volume AS converted_volume, c.cum_volume AS converted_cum_volume,
         n.volume AS new_volume, n.cum_volume AS new_cum_volume,
         l.existing_lift, l.converted_lift, pp.share AS pp_share, np.share AS np_share
  FROM cum_volumes e
  JOIN cum_volumes c ON c.week = e.week AND c.cohort = 'converted' AND c.cutoff = 'start'
  JOIN cum_volumes n ON n.week = e.week AND n.cohort = 'new' AND n.cutoff = 'start'
  LEFT JOIN lifts_resolved l ON l.week = e.week
  LEFT JOIN shares pp ON pp.week = e.week AND pp.activation_type = 'PP'
  LEFT JOIN shares np ON np.week = e.week AND np.activation_type = 'NP'
  WHERE e.cohort = 'existing'
),
report_split AS (
  SELECT *,
         CAST(round_even((1 - 1 / nullif(1 + existing_lift, 0)) * existing_volume, 0) AS BIGINT) AS existing_inc,
         CAST(round_even(converted_volume * (1 - pp_share), 0) AS BIGINT) AS converted_cf,
         CAST(round_even(new_volume * (1 - np_share), 0) AS BIGINT) AS new_cf
  FROM report_inputs
),
report_parts AS (
  SELECT *,
         converted_volume - converted_cf AS converted_addl,
         CAST(round_even((1 - 1 / nullif(1 + existing_lift, 0)) * converted_cf, 0) AS BIGINT) AS converted_inc_cf,
         CAST(round_even((1 - 1 / nullif(1 + converted_lift, 0)) * (converted_volume - converted_cf), 0) AS BIGINT) AS converted_inc_addl,
         new_volume - new_cf AS new_addl,
         CAST(round_even((1 - 1 / nullif(1 + existing_lift, 0)) * new_cf, 0) AS BIGINT) AS new_inc_cf,
         new_volume - new_cf AS new_inc_addl
  FROM report_split
),
report_totals AS (
  SELECT *,
         existing_inc + converted_inc_cf + converted_inc_addl + new_inc_cf + new_inc_addl AS total_inc,
         existing_volume + converted_volume + new_volume AS total_observed
  FROM report_parts
),
report_ols AS (
  SELECT week_num, year_num, week, weeks_since_launch,
         existing_volume, existing_cum_volume, existing_lift, existing_inc,
         converted_volume, converted_cum_volume, converted_lift, converted_cf, converted_addl,
         converted_inc_cf, converted_inc_addl,
         new_volume, new_cum_volume, new_cf, new_addl, new_inc_cf, new_inc_addl,
         total_inc, total_observed,
         CASE WHEN total_inc IS NULL THEN NULL
              ELSE sum(total_inc) OVER (ORDER BY week ROWS UNBOUNDED PRECEDING) END::BIGINT AS cum_inc,
         sum(total_observed) OVER (ORDER BY week ROWS UNBOUNDED PRECEDING)::BIGINT AS cum_observed
  FROM report_totals
)

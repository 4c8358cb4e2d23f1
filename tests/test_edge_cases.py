"""Hand-built edge cases of the label, volume, lift and attribution rules.

All rides, riders and dates below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from launchlift.config import LaunchConfig
from launchlift.functions.dates import iso_week, iso_year, week_start
from launchlift.functions.labels import classify_activation, classify_program
from launchlift.functions.numeric import round_half_even
from launchlift.operators.relational import running_sum
from launchlift.plans import facts, lifts, report, volumes
from launchlift.schemas import ACTIVITIES, ENTERPRISE, LIFTS, TAGS, USERS

CFG = LaunchConfig()
T = dt.datetime


def ride(i, entity, when, status="finished", concierge=False, pay="10.00", program=True, region="harbor"):
    return (i, entity, when, region, status, concierge, None if pay is None else Decimal(pay), program, when.strftime("%Y-%m-%d"))


def test_qualifying_drops_null_flags_and_missing_enterprise(spark):
    rides = spark.createDataFrame(
        [
            ride(1, 10, T(2025, 3, 1, 9)),
            ride(2, 10, T(2025, 3, 1, 9), program=None),
            ride(3, 10, T(2025, 3, 1, 9), concierge=None),
            ride(4, 10, T(2025, 3, 1, 9), status="FINISHED"),
            ride(5, 10, T(2025, 3, 1, 9), pay=None),
            ride(6, 10, T(2025, 3, 2, 9)),  # program ride without an enterprise row
            ride(7, 10, T(2025, 3, 3, 9), program=False),
            ride(8, 11, T(2025, 3, 3, 9), program=False),  # personal ride of a non-member
            ride(1, 10, T(2025, 3, 1, 9)),  # exact repeat
        ],
        ACTIVITIES,
    )
    ent = spark.createDataFrame([(1, 10, 5, T(2025, 3, 1, 9), "finished", "2025-03-01")], ENTERPRISE)
    q = facts.qualifying_activities(rides, "2025-01-01")
    assert sorted(r.activity_id for r in q.collect()) == [1, 6, 7, 8]
    recorded = facts.enterprise_recorded(q, ent, "2025-01-01")
    members = facts.program_members(recorded)
    rides_of_members = facts.member_activity(q, recorded, members)
    got = sorted((r.activity_id, r.is_program) for r in rides_of_members.collect())
    assert got == [(1, True), (7, False)]


def test_collapsed_tag_takes_each_minimum_independently(spark):
    tags = spark.createDataFrame(
        [(1, 1, "organic", "2025-03-01"), (1, 2, "autopay", "2025-03-01")], TAGS
    )
    row = facts.collapse_tags(tags, "2025-01-01").collect()[0]
    assert (row.profile_id, row.program_type) == (1, "autopay")


def test_most_used_ties_go_to_lower_profile(spark):
    usage = spark.createDataFrame(
        [(10, 7, "autopay", 3), (10, 5, "organic", 3), (10, None, None, 3), (11, None, None, 4), (11, 2, "x", 3)],
        "entity_id bigint, profile_id bigint, program_type string, rides bigint",
    )
    got = {r.entity_id: r.main_profile_id for r in facts.most_used_profile(usage).collect()}
    assert got == {10: 5, 11: None}


@pytest.mark.parametrize(
    "first, activated, expected",
    [
        (T(2025, 9, 1, 23), T(2025, 9, 2, 1), "NP"),
        (None, T(2025, 9, 2, 1), "NP"),
        (T(2025, 9, 1, 1), None, "NP"),
        (T(2025, 9, 1, 1), T(2025, 9, 2, 1), "PP"),
    ],
)
def test_activation_type_needs_a_full_day(spark, first, activated, expected):
    df = spark.createDataFrame([(first, activated)], "f timestamp_ntz, a timestamp_ntz")
    assert df.select(classify_activation("a", "f")).first()[0] == expected


@pytest.mark.parametrize(
    "ptype, activated, eligibility, expected",
    [
        (None, T(2021, 8, 11, 23), None, "legacy"),
        (None, T(2021, 8, 12), None, "organic"),
        (None, None, None, None),
        ("autopay", T(2024, 1, 1), "Eligible", "managed"),
        ("autopay", T(2024, 1, 1), None, "organic"),
        ("autopay", T(2024, 1, 1), "Eligible ", "organic"),
        ("Autopay", T(2024, 1, 1), "Eligible", "Autopay"),
        ("manual expense", T(2024, 1, 1), "Eligible", "managed"),
        ("invoice", T(2024, 1, 1), "Eligible", "invoice"),
    ],
)
def test_program_class_rules(spark, ptype, activated, eligibility, expected):
    df = spark.createDataFrame([(ptype, activated, eligibility)], "t string, a timestamp_ntz, e string")
    got = df.select(classify_program("t", "a", "e", CFG.legacy_cutoff)).first()[0]
    assert got == expected


def test_iso_week_keys_across_new_year(spark):
    df = spark.createDataFrame([(T(2025, 12, 30, 8),), (T(2026, 1, 2, 8),)], "t timestamp_ntz")
    rows = df.select(week_start("t").alias("w")).select("w", iso_week("w"), iso_year("w")).distinct().collect()
    assert [tuple(r) for r in rows] == [(dt.date(2025, 12, 29), 1, 2026)]


def _cohort_rides(spark, rows):
    return spark.createDataFrame(
        rows,
        "activity_id bigint, entity_id bigint, requested_at timestamp_ntz, region string, "
        "is_program boolean, ds string",
    )


def _cohorts(spark, rows):
    return spark.createDataFrame(
        rows, "entity_id bigint, cohort string, main_program_class string, main_activated_at timestamp_ntz"
    )


@pytest.mark.parametrize("cutoff, expected", [("start_of_day", 0), ("end_of_day", 1)])
def test_sunday_activation_counts_only_with_end_of_day(spark, cutoff, expected):
    sunday = T(2025, 8, 10, 9)
    rides = _cohort_rides(spark, [(1, 10, sunday, "harbor", True, "2025-08-10")])
    cohorts = _cohorts(spark, [(10, "converted", "managed", sunday)])
    vol = volumes.cohort_weekly_volumes(
        volumes.managed_cohort_rides(rides, cohorts, CFG), CFG, cutoff=cutoff
    )
    first = vol.where("cohort = 'converted' AND week = DATE'2025-08-04'").first()
    assert first.volume == expected


def test_empty_weeks_have_zero_volume_and_activation_at_launch_counts(spark):
    rides = _cohort_rides(spark, [(1, 10, T(2025, 8, 20, 9), "harbor", False, "2025-08-20")])
    cohorts = _cohorts(spark, [(10, "new", "managed", CFG.launch_ts)])
    vol = volumes.cohort_weekly_volumes(volumes.managed_cohort_rides(rides, cohorts, CFG), CFG)
    new = {r.week: (r.volume, r.cum_volume) for r in vol.where("cohort = 'new'").collect()}
    assert len(new) == 22
    assert new[dt.date(2025, 8, 4)] == (0, 0)
    assert new[dt.date(2025, 8, 18)] == (1, 1)
    assert new[dt.date(2025, 12, 29)] == (0, 1)


def _lift_rows(spark, rows):
    return spark.createDataFrame(rows, LIFTS)


def test_lift_upsert_and_distinct_modes(spark):
    monday = dt.date(2025, 9, 22)
    same = (39, 2025, monday, 0.0129, 2.098, T(2025, 9, 30, 10))
    corrected = (39, 2025, monday, 0.016, 2.098, T(2025, 10, 2, 13))
    bad = (38, 2052, dt.date(2025, 9, 16), 0.0188, 0.95, T(2025, 9, 24, 10))
    entered = _lift_rows(spark, [same, same])
    assert lifts.resolve_lifts(entered).count() == 1
    both = _lift_rows(spark, [same, same, corrected, bad])
    assert lifts.append_lifts_distinct(both).count() == 3
    resolved = lifts.resolve_lifts(both).collect()
    assert [(r.week, r.existing_lift) for r in resolved] == [(monday, 0.016)]
    reasons = sorted(r.reason for r in lifts.validate_lifts(both).collect())
    assert reasons == ["bad_week", "superseded"]
    again = lifts.resolve_lifts(lifts.resolve_lifts(both))
    assert [tuple(r) for r in again.collect()] == [tuple(r) for r in resolved]


def test_running_sum_keeps_null_rows_null(spark):
    df = spark.createDataFrame([(1, 1), (2, None), (3, 2)], "week int, v bigint")
    out = running_sum(df, "v", "week", name="c", keep_null_rows=True).orderBy("week")
    assert [r.c for r in out.collect()] == [1, None, 3]


def test_rounding_is_half_to_even(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-0.5,)], "x double")
    assert [r[0] for r in df.select(round_half_even(F.col("x"))).collect()] == [2, 4, 0]


def test_excess_share_rules(spark):
    cf = spark.createDataFrame(
        [("PP", dt.date(2025, 8, 4), 10, 7.4), ("PP", dt.date(2025, 8, 11), 0, 0.2), ("NP", dt.date(2025, 8, 4), 5, 9.0)],
        "activation_type string, week date, actual bigint, predicted double",
    )
    rounded = {(r.activation_type, r.week): (r.excess, r.share) for r in report.excess_share(cf).collect()}
    assert rounded[("PP", dt.date(2025, 8, 4))] == (3, 0.3)
    assert rounded[("PP", dt.date(2025, 8, 11))] == (0, None)
    assert rounded[("NP", dt.date(2025, 8, 4))] == (0, 0.0)
    raw = {(r.activation_type, r.week): r.excess for r in report.excess_share(cf, rounding=False).collect()}
    assert raw[("PP", dt.date(2025, 8, 4))] == pytest.approx(2.6)


def test_lift_of_minus_one_gives_null_not_error(spark):
    frame = spark.createDataFrame(
        [(dt.date(2025, 8, 4), 100, 10, 5, -1.0, 0.5, 0.1, 0.2)],
        "week date, existing_volume bigint, converted_volume bigint, new_volume bigint, "
        "existing_lift double, converted_lift double, pp_share double, np_share double",
    )
    row = report.attribute(frame).first()
    assert row.existing_inc is None and row.converted_inc_cf is None and row.new_inc_cf is None
    assert row.converted_inc_addl is not None


def test_users_without_row_are_left_out_of_cohorts(spark):
    members = spark.createDataFrame([(10,), (11,)], "entity_id bigint")
    users = spark.createDataFrame([(10, T(2025, 9, 1), T(2025, 9, 1))], USERS)
    most_used = spark.createDataFrame(
        [(10, 5, "autopay", 1), (11, 6, "autopay", 1)],
        "entity_id bigint, main_profile_id bigint, main_program_type string, rides bigint",
    )
    first = spark.createDataFrame(
        [(5, T(2025, 9, 2), 1, "Eligible")],
        "profile_id bigint, activated_at timestamp_ntz, org_id bigint, eligibility string",
    )
    entity_first = spark.createDataFrame([(10, CFG.launch_ts), (11, None)], "entity_id bigint, first_activated_at timestamp_ntz")
    rows = facts.entity_cohorts(members, users, most_used, first, entity_first, CFG).collect()
    assert [(r.entity_id, r.cohort, r.subcohort, r.signup_after_launch) for r in rows] == [
        (10, "new", "new-managed", True)
    ]


def test_unreconciled_series_fail_the_check(spark):
    from launchlift.plans.activations import assert_reconciled

    totals = spark.createDataFrame(
        [("NP", 3, 5, 7, 5, 7), ("PP", 3, 4, 4, 5, 4)],
        "activation_type string, weeks bigint, managed_total bigint, organic_total bigint, "
        "long_managed bigint, long_organic bigint",
    )
    with pytest.raises(ValueError, match="reconcile"):
        assert_reconciled(totals)
    assert_reconciled(totals.where("activation_type = 'NP'"))

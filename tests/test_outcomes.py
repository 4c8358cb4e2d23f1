"""Retention and value of the launch, on small rows made up here and on whole tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from launchlift import jobs
from launchlift.config import LaunchConfig
from launchlift.plans import outcomes
from tests.conftest import data_dir

CONFIG = LaunchConfig(report_end=dt.date(2025, 8, 17))


def test_retention_counts_riders_once_a_week(spark):
    cohorts = spark.sql(
        "select * from values (1L, timestamp_ntz'2025-08-05 10:00:00', 'a'), (2L, timestamp_ntz'2025-08-10 23:00:00', 'a'),"
        " (3L, timestamp_ntz'2025-01-05 10:00:00', 'a'), (4L, null, 'unknown') t(entity_id, first_activated_at, subcohort)"
    )
    rides = spark.sql(
        "select * from values (1L, timestamp_ntz'2025-08-05 10:00:00', true), (1L, timestamp_ntz'2025-08-06 10:00:00', true),"
        " (2L, timestamp_ntz'2025-08-10 23:00:00', true), (2L, timestamp_ntz'2025-08-12 00:00:00', false),"
        " (2L, null, true), (3L, timestamp_ntz'2025-08-12 00:00:00', true) t(entity_id, requested_at, is_program)"
    )
    found = outcomes.activation_retention(rides, outcomes.activated_riders(cohorts, CONFIG), CONFIG)
    week = dt.date(2025, 8, 4)
    assert sorted(map(tuple, found.collect())) == [(week, "a", 0, 2, 2, 3, 1.0), (week, "a", 1, 2, 0, 0, 0.0)]


def test_value_of_an_average_ride(spark):
    rides = spark.sql(
        "select *, date'2025-08-04' week, cast(null as timestamp_ntz) main_activated_at"
        " from values (1L, 'existing'), (2L, 'existing'), (3L, 'new') t(activity_id, cohort)"
    )
    amounts = spark.sql("select 1L activity_id, 10.00BD bookings, -4.00BD net_revenue, cast(null as decimal(18,2)) margin")
    report = spark.sql(
        "select date'2025-08-04' week, 1L existing_inc, 1L converted_inc_cf, cast(null as bigint) converted_inc_addl,"
        " 2L new_inc_cf, 1L new_inc_addl"
    )
    found = {(str(r.week), r.cohort): r for r in outcomes.incremental_value(rides, amounts, report, CONFIG).collect()}
    assert len(found) == 6
    first = found["2025-08-04", "existing"]
    assert (first.rides, first.bookings, first.margin, first.inc_bookings, first.inc_net_revenue) == (2, 10, 0, 5.0, -2.0)
    assert first.inc_margin == 0.0
    new = found["2025-08-04", "new"]  # its rider has not activated yet
    assert (new.rides, new.inc_rides, new.inc_bookings) == (0, 3, None)
    assert found["2025-08-04", "converted"].inc_rides is None


def test_outcomes_agree_with_volumes_and_cohorts(spark):
    root = data_dir("sf0.001")
    value = jobs.incremental_value(spark, root)
    volume = jobs.weekly_existing_volume(spark, root).select("week", "volume")
    assert sorted(value.where("cohort = 'existing'").select("week", "rides").collect()) == sorted(volume.collect())
    kept = jobs.activation_retention(spark, root).where("weeks_since = 0").agg(F.sum("riders")).first()[0]
    activated = jobs.entity_cohorts(spark, root).where("first_activated_at >= '2025-01-06' and first_activated_at < '2026-01-05'")
    assert kept == activated.count()

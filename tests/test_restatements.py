"""Restated volumes equal those of runs made one by one; reports can read estimated lifts."""

import datetime as dt
import re
from dataclasses import replace

import pytest

from launchlift import jobs
from launchlift.config import DEFAULT
from launchlift.plans import lift_estimates
from launchlift.schemas import DAY_PARTITIONED
from launchlift.sources.tables import Sources
from launchlift.study import Study
from tests.conftest import data_dir


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_restated_volumes_equal_separate_runs(spark, name):
    root = data_dir(name)
    rows = jobs.volume_restatements(spark, root).collect()
    found = {(r.run_date, r.week, r.cohort): r.volume for r in rows}
    assert len(found) == len(rows) == 3 * sum(range(1, 23)) and any(r.change for r in rows)
    for r in rows:
        before = found.get((r.run_date - dt.timedelta(7), r.week, r.cohort))
        assert r.change == (None if before is None else r.volume - before)
    for day in (dt.date(2025, 8, 11), dt.date(2025, 11, 3), dt.date(2026, 1, 5)):
        alone = Study(Sources(spark, root, before=str(day)), replace(DEFAULT, report_end=day - dt.timedelta(1)))
        want = {(r.week, r.cohort): r.volume for r in alone.cohort_volumes().collect()}
        assert {key[1:]: volume for key, volume in found.items() if key[0] == day} == want


def test_restated_volumes_broadcast_no_rides_or_riders(spark, capsys):
    jobs.volume_restatements(spark, data_dir("sf0.001")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [entity_id" in plan and not re.search(r"BroadcastHashJoin \[(entity|activity|main_profile)_id", plan)


def test_a_tag_that_arrives_late_moves_its_rider(spark, tmp_path):
    """Two rides made up for the test; the second one's tag arrives two weeks later and decides the main profile."""
    at = lambda month, day: dt.datetime(2025, month, day, 9)
    tables = {
        "activities": [(1, 7, at(3, 3), "r", "finished", False, 1, True, "2025-03-03"), (2, 7, at(8, 5), "r", "finished", False, 1, True, "2025-08-05")],
        "enterprise": [(1, 7, 5, at(3, 3), "finished", "2025-03-03"), (2, 7, 5, at(8, 5), "finished", "2025-08-05")],
        "tags": [(1, 20, "organic", "2025-03-03"), (2, 10, "autopay", "2025-08-20")],
        "users": [(7, at(1, 1), at(1, 1))],
        "orgs": [(5, "Eligible")],
    }
    source = Sources(spark, data_dir("sf0.001"))
    for name in (*DAY_PARTITIONED, "users", "orgs"):
        rows = [tuple(float(v) if c == "payment" else v for c, v in zip(source.table(name).columns, row)) for row in tables.get(name, [])]
        schema = source.table(name).schema
        made = spark.createDataFrame(rows, ", ".join(f"{f.name} {'double' if f.name == 'payment' else f.dataType.simpleString()}" for f in schema))
        made.select(*(made[f.name].cast(f.dataType) for f in schema)).write.parquet(f"{tmp_path}/{name}.parquet")
    last = dt.date(2025, 9, 1)
    rows = jobs.volume_restatements(spark, str(tmp_path), last_run=last).where("week = date'2025-08-04' and cohort = 'existing'")
    found = {r.run_date: (r.volume, r.change) for r in rows.collect()}
    assert found == {dt.date(2025, 8, 11): (0, None), dt.date(2025, 8, 18): (0, 0), dt.date(2025, 8, 25): (1, 1), last: (1, 0)}


def test_reports_read_estimated_lifts(spark, tmp_path):
    root = data_dir("sf0.01")
    estimates = {(r.week, r.cohort): r.lift for r in jobs.estimate_lifts(spark, root, f"{tmp_path}/lifts").collect()}
    rows = spark.read.schema(Sources(spark, root).lifts.schema).parquet(f"{tmp_path}/lifts")
    assert rows.count() == 22 and jobs.lifts.validate_lifts(rows).isEmpty()
    report = jobs.incrementality_report_ols(spark, root, lift_table=f"{tmp_path}/lifts").collect()
    assert {(r.week, r.existing_lift, r.converted_lift) for r in report} == {
        (week, lift, estimates[week, "converted"]) for (week, cohort), lift in estimates.items() if cohort == "existing"
    }


def test_twice_the_organic_rides_halve_the_growth(spark):
    """Four riders made up for the test."""
    week = dt.date(2025, 9, 1)
    rides = [(rider, day) for rider in (1, 2, 3, 4) for day in (dt.datetime(2025, 3, 4), dt.datetime(2025, 5, 6))]
    rides += [(1, dt.datetime(2025, 9, 2))] * 3 + [(3, dt.datetime(2025, 9, 7, 23))] * 2
    first = dt.datetime(2025, 3, 4)
    riders = [(i, "existing", "managed" if i < 3 else "organic", first) for i in (1, 2, 3, 4)]
    cohorts = spark.createDataFrame(riders, "entity_id long, cohort string, main_program_class string, first_activated_at timestamp_ntz")

    def lift(rows) -> tuple:
        table = spark.createDataFrame(rows, "entity_id long, requested_at timestamp_ntz")
        found = lift_estimates.weekly_lifts(table, cohorts, DEFAULT).where(f"week = date'{week}' and cohort = 'existing'")
        return tuple(found.first())[2:]

    once, twice = lift(rides), lift(rides + rides[-2:])
    assert once[:2] == twice[:2] == (2, 2)
    assert once[2] == pytest.approx(0.5) and 1 + twice[2] == pytest.approx(0.75)
    assert once[3:] == pytest.approx((1.5 * 2.718281828459045**-1.96 - 1, 1.5 * 2.718281828459045**1.96 - 1))

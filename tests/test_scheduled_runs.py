"""Dated runs over stored tables: they know only what had arrived, resume where they stopped, and repeat without effect."""

import datetime as dt
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from launchlift import jobs, runs
from launchlift.config import DEFAULT, LaunchConfig
from launchlift.schemas import DAY_PARTITIONED, SOURCES
from launchlift.plans import facts
from launchlift.sources.tables import Sources
from launchlift.study import Study
from tests.conftest import data_dir

RUN_DATE = dt.date(2025, 11, 10)


class Stopped(Exception):
    """Stands for a run that is cut short."""


@pytest.fixture(scope="module")
def entered(spark):
    row = (45, 2025, dt.date(2025, 11, 3), 0.0137, 1.1763, dt.datetime(2025, 11, 10))
    return spark.createDataFrame([row], SOURCES["lifts"])


def tables_before(spark, root: str, day: dt.date, folder: str) -> str:
    """A copy of the tables as they were before ``day``."""
    for name in SOURCES:
        rows = spark.read.parquet(f"{root}/{name}.parquet")
        if name in DAY_PARTITIONED:
            rows = rows.where(F.col("ds") < str(day))
        if name == "lifts":
            rows = rows.where(F.col("entered_at") < F.lit(dt.datetime.combine(day, dt.time())))
        rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_weekly_run_reports_what_was_known_on_its_date(spark, entered, tmp_path):
    root, out = data_dir("sf0.01"), f"{tmp_path}/runs"
    report = runs.weekly_report_run(spark, root, RUN_DATE, entered, out, table="weekly_run_test").orderBy("week").collect()
    assert [r.week for r in report] == [dt.date(2025, 8, 4) + dt.timedelta(7 * i) for i in range(14)]
    assert (report[-1].existing_lift, report[-1].converted_lift) == (0.0137, 1.1763)
    assert spark.table("weekly_run_test").orderBy("week").collect() == report
    assert spark.read.parquet(f"{out}/report").orderBy("week").collect() == report

    # Built from the raw tables of that day, without any later row, the report is the same.
    past = tables_before(spark, root, RUN_DATE, f"{tmp_path}/past")
    study = Study.load(spark, past, LaunchConfig.for_run(RUN_DATE))
    study.sources = study.sources.with_tables(lifts=study.sources.lifts.unionByName(entered))
    models = jobs.arimax.fit_models(study.series, ("activation_type",), study.config)
    forecast = jobs.arimax.forecast(study.series, models, ("activation_type",), study.config)
    assert study.report(forecast).orderBy("week").collect() == report

    # Lifts, rides, models and the dated report aren't written again.
    stored = lambda: {f: os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(out) for f in fs if "/rows" in d}
    written = stored()
    again = runs.weekly_report_run(spark, root, RUN_DATE, entered, out).orderBy("week").collect()
    assert again == report
    assert written and written == stored()
    (csv,) = [f for f in os.listdir(f"{out}/run_date={RUN_DATE}/report-csv") if f.endswith(".csv")]
    with open(f"{out}/run_date={RUN_DATE}/report-csv/{csv}") as lines:
        assert [line.split(",")[2] for line in lines] == ["week", *(str(r.week) for r in report)]


@pytest.mark.parametrize("name, first_until", [("odd", "2025-12-15"), ("sf0.01", "2026-01-05")])
def test_updated_ride_table_equals_a_full_rebuild(spark, monkeypatch, tmp_path, name, first_until):
    root, store = data_dir(name), f"{tmp_path}/store"
    write = runs.write_partitioned

    def stop(df, path, partition_by=(), dynamic=False):
        if dynamic:
            raise Stopped
        write(df, path, partition_by, dynamic)

    monkeypatch.setattr(runs, "write_partitioned", stop)
    with pytest.raises(Stopped):
        runs.update_activity_facts(spark, root, store, first_until)
    monkeypatch.undo()
    changes = runs.update_activity_facts(spark, root, store, first_until).collect()

    old = Study(Sources(spark, root, before=first_until)).activity_facts
    new = Study(Sources(spark, root)).activity_facts
    table = spark.read.parquet(f"{store}/rides/rows").select(*new.columns)
    assert table.exceptAll(new).isEmpty() and new.exceptAll(table).isEmpty()

    label = lambda r: tuple(r[c] for c in runs.LABELS)
    before, want = {r.activity_id: r for r in old.collect()}, {}
    for r in new.collect():
        was = before.pop(r.activity_id, None)
        if was is None or label(was) != label(r):
            want[r.activity_id] = ("relabelled" if was else "added", *label(r), was and was.subcohort)
    assert not before
    assert {r.activity_id: (r.change, *label(r), r.old_subcohort) for r in changes} == want and len(changes) == len(want)
    assert {r.change for r in changes} == {"added", "relabelled"}

    assert sorted(runs.update_activity_facts(spark, root, store).collect(), key=str) == sorted(changes, key=str)
    again = spark.read.parquet(f"{store}/rides/rows").select(*new.columns)
    assert again.exceptAll(table).isEmpty() and again.count() == new.count()


def test_rides_are_dealt_to_days_once_per_update(spark, monkeypatch, tmp_path):
    dealt, write = [], runs.write_once

    def noted(session, path, build, partition_by=()):
        if partition_by:
            dealt.append(path)
        return write(session, path, build, partition_by)

    monkeypatch.setattr(runs, "write_once", noted)
    runs.update_activity_facts(spark, data_dir("sf0.001"), f"{tmp_path}/store")
    assert dealt == [f"{tmp_path}/store/rides"]


def test_missed_weeks_are_made_up_one_by_one(spark, monkeypatch, tmp_path):
    root, path = data_dir("sf0.01"), f"{tmp_path}/history"
    study, dates = runs.Study, []

    def stop_at_third(sources, config):
        dates.append(sources.before)
        if len(dates) == 3:
            raise Stopped
        return study(sources, config)

    monkeypatch.setattr(runs, "Study", stop_at_third)
    with pytest.raises(Stopped):
        runs.catch_up_volume_history(spark, root, path)
    found = runs.catch_up_volume_history(spark, root, path).collect()
    assert dates == ["2025-12-08", "2025-12-15", "2025-12-22", "2025-12-22", "2025-12-29", "2026-01-05"]
    assert sorted(runs.catch_up_volume_history(spark, root, path).collect()) == sorted(found) and len(dates) == 6

    source = Sources(spark, root).volume_history.distinct().collect()
    added = [r for r in found if r.week > max(s.week for s in source)]
    assert len(found) == len(source) + len(added) == len(source) + 15
    # One of the weeks from the tables of its run date alone.
    past = tables_before(spark, root, dt.date(2025, 12, 22), f"{tmp_path}/past")
    config = replace(DEFAULT, report_end=dt.date(2025, 12, 21))
    volumes = Study.load(spark, past, config).cohort_volumes().where("week = date'2025-12-15'").collect()
    assert {(r.cohort, r.volume) for r in volumes} == {(r.cohort, r.volume) for r in added if r.week == dt.date(2025, 12, 15)}


def test_missed_weeks_share_one_pass_over_the_rides(spark, monkeypatch, tmp_path):
    passes, qualifying = [], facts.qualifying_activities
    monkeypatch.setattr(facts, "qualifying_activities", lambda *given: passes.append(given) or qualifying(*given))
    found = runs.catch_up_volume_history(spark, data_dir("sf0.001"), f"{tmp_path}/history")
    assert found.where("week > date'2025-11-24'").count() == 15 and len(passes) == 1


def test_reports_read_the_stored_ride_table(spark, tmp_path):
    root, rides = data_dir("sf0.01"), f"{tmp_path}/rides"
    jobs.build_activity_facts(spark, root, rides)
    for job in (jobs.incrementality_report_ols, jobs.incrementality_report_by_region_ols):
        raw, stored = job(spark, root), job(spark, root, rides=rides)
        assert stored.exceptAll(raw).isEmpty() and raw.count() == stored.count()
    study = jobs._study(spark, root, rides=rides)
    files = study.weekly_activations.inputFiles() + study.cohort_volumes().inputFiles()
    assert files and not [f for f in files if "users" not in f and str(tmp_path) not in f]


def test_one_region_can_be_read_alone(spark, tmp_path):
    report = jobs.incrementality_report_by_region_ols(spark, data_dir("sf0.001"), f"{tmp_path}/regions")
    region = report.where("region is not null").first().region
    alone = spark.read.parquet(f"{tmp_path}/regions").where(F.col("region_key") == F.sha2(F.lit(region), 256))
    assert {r.region for r in alone.collect()} == {region}
    assert "PartitionFilters: [isnotnull(region_key" in alone._jdf.queryExecution().toString()


def test_completeness_is_written_before_and_after_dropping_rows(spark, tmp_path):
    complete = jobs.drop_incomplete_activations(spark, data_dir("sf0.001"), f"{tmp_path}/profile")
    counts = {(r.stage, r.column_name): (r.row_count, r.non_null) for r in spark.read.parquet(f"{tmp_path}/profile").collect()}
    assert counts["after", "week"] == (complete.count(), complete.count())
    rows = counts["before", "week"][0]
    assert rows >= complete.count() >= rows - sum(rows - n for (stage, _), (_, n) in counts.items() if stage == "before")


def test_models_that_score_differently_once_stored_fail(spark):
    study = Study.load(spark, data_dir("sf0.001"))
    models = jobs.arimax.fit_models(study.series, ("activation_type",), study.config).persist()
    jobs.assert_same_scores(study, models, models)
    with pytest.raises(ValueError, match="differently"):
        jobs.assert_same_scores(study, models, models.withColumn("beta", F.col("beta") + 0.1))

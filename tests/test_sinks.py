"""Sinks and table maintenance: CSV exports, model tables, reruns that change nothing."""

from __future__ import annotations

import csv
import glob
import os

from launchlift import jobs
from launchlift.plans import lifts
from tests.conftest import data_dir


def test_bucketed_rides_join_without_a_shuffle(spark):
    rides = jobs.build_activity_facts(spark, data_dir("sf0.001"), table="bucketed_rides_test", buckets=5)
    other = spark.range(1000).withColumnRenamed("id", "activity_id").repartition(3).hint("merge")
    plan = rides.hint("merge").join(other, "activity_id")._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and plan.count("Exchange hashpartitioning") == 1


def test_report_csv_is_one_sorted_file_with_header(spark, scratch):
    out = os.path.join(scratch, "report-csv")
    report = jobs.incrementality_report_ols(spark, data_dir("sf0.001"), csv_out=out)
    files = glob.glob(os.path.join(out, "*.csv"))
    assert len(files) == 1
    with open(files[0]) as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == report.columns
    weeks = [r[2] for r in rows[1:]]
    assert weeks == sorted(weeks) and len(weeks) == 22


def test_report_table_is_replaced(spark):
    jobs.incrementality_report_ols(spark, data_dir("sf0.001"), table="report_ols_test")
    jobs.incrementality_report_ols(spark, data_dir("sf0.001"), table="report_ols_test")
    assert spark.table("report_ols_test").count() == 22
    jobs.incrementality_report_by_region_ols(spark, data_dir("sf0.001"), table="report_region_test")
    assert "region" in spark.table("report_region_test").columns


def test_history_refresh_rerun_changes_nothing(spark, scratch):
    out = os.path.join(scratch, "history")
    first = jobs.refresh_volume_history(spark, data_dir("sf0.001"), out=out)
    rows = sorted(map(tuple, first.select("week", "week_num", "year_num", "cohort", "volume").collect()))
    again = jobs.refresh_volume_history(spark, data_dir("sf0.001"), out=out)
    assert sorted(map(tuple, again.select("week", "week_num", "year_num", "cohort", "volume").collect())) == rows
    window = [r for r in rows if str(r[0]) >= "2025-09-01"]
    assert len({(r[0], r[3]) for r in window}) == len(window)


def test_lift_upsert_writes_and_is_idempotent(spark, scratch):
    out = os.path.join(scratch, "lifts")
    quarantine = os.path.join(scratch, "lifts-rejected")
    stored = jobs.upsert_lifts(spark, data_dir("sf0.001"), out=out, quarantine=quarantine)
    rows = sorted(map(tuple, stored.collect()))
    assert sorted(map(tuple, lifts.resolve_lifts(stored).collect())) == rows
    rejected = spark.read.parquet(quarantine)
    distinct = spark.read.parquet(os.path.join(data_dir("sf0.001"), "lifts.parquet")).distinct().count()
    assert rejected.count() + len(rows) == distinct


def test_counterfactual_csv_per_activation_type(spark, scratch):
    out = os.path.join(scratch, "counterfactual-csv")
    jobs.score_counterfactual(spark, data_dir("sf0.001"), csv_out=out)
    folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "activation_type=*")))
    assert folders == ["activation_type=NP", "activation_type=PP"]
    for folder in folders:
        assert len(glob.glob(os.path.join(out, folder, "*.csv"))) == 1


def test_facts_table_is_written_by_day(spark, scratch):
    out = os.path.join(scratch, "facts")
    facts = jobs.build_activity_facts(spark, data_dir("sf0.001"), out=out)
    assert len(facts.columns) == 22
    assert glob.glob(os.path.join(out, "ds=*"))

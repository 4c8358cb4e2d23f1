"""Jobs over time: late files, reruns, other weeks and newly entered rows. Small tables are made up here."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from launchlift import jobs
from launchlift.config import DEFAULT, LaunchConfig
from launchlift.plans import arimax, facts
from launchlift.streaming import rides as streams
from tests.compare import diff_frames, spark_frame
from tests.conftest import data_dir


def test_weekly_stream_counts_files_that_arrive_in_reverse_order(spark, scratch):
    landing = os.path.join(scratch, "reverse", "landing")
    os.makedirs(landing)
    table = pq.read_table(os.path.join(data_dir("sf0.001"), "activities.parquet")).sort_by([("ds", "descending")])
    part = -(-table.num_rows // 4)
    folder = os.path.join(scratch, "reverse", "out")
    for i in range(4):
        pq.write_table(table.slice(i * part, part), os.path.join(landing, f"part-{i}.parquet"))
        rides = streams.read_ride_stream(spark, landing, max_files_per_trigger=1)
        streams.start_weekly_program_rides(rides, f"{folder}/sink", f"{folder}/checkpoint").awaitTermination()
    batch = jobs.weekly_distinct_riders_by_region(spark, data_dir("sf0.001"))
    expected = spark_frame(batch.where("kind = 'program'").select("week", "region", "rides"))
    assert diff_frames(spark_frame(streams.read_weekly_program_rides(spark, f"{folder}/sink")), expected) is None


def test_history_keeps_stored_weeks_outside_the_window(spark, scratch):
    root, out = data_dir("sf0.001"), os.path.join(scratch, "history")
    first = jobs.refresh_volume_history(spark, root, out)
    columns = first.columns
    changed = first.where("week = '2025-08-04'").withColumn("volume", F.lit(-7).cast("long"))
    rows = [tuple(r) for r in changed.collect()]
    assert rows
    spark.createDataFrame(rows, first.schema).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("week").parquet(out)
    before = sorted(map(tuple, spark.read.schema(first.schema).parquet(out).select(*columns).collect()), key=str)
    again = sorted(map(tuple, jobs.refresh_volume_history(spark, root, out).collect()), key=str)
    assert again == before and (-7 in {r[columns.index("volume")] for r in again})


def test_every_series_has_a_model_row(spark):
    weeks = [DEFAULT.launch + dt.timedelta(days=7 * i) for i in range(-40, 4)]
    rows = [("NP", w, i + i % 3, 2 * i + i % 5) for i, w in enumerate(weeks)]
    rows += [("PP", w, 5, 3) for w in weeks if w >= DEFAULT.launch]
    series = spark.createDataFrame(rows, "activation_type string, week date, managed long, organic long")
    config = dataclasses.replace(DEFAULT, arimax_orders=(("NP", 0, 1), ("PP", 2, 0)))
    models = arimax.fit_models(series, ["activation_type"], config).cache()
    found = {r.activation_type: (r.status, r.n_obs, r.train_end) for r in models.collect()}
    assert found["NP"] == ("ok", 40, dt.date(2025, 7, 28))
    assert found["PP"][0] != "ok" and found["PP"][1:] == (0, None)
    # Without autoregression, the last error carries on unchanged.
    ahead = arimax.forecast(series, models, ["activation_type"], config).orderBy("week").collect()
    assert len(ahead) == 4 and all(r.predicted is not None for r in ahead)


def test_report_for_another_week_with_a_new_lift(spark):
    config = LaunchConfig.for_run(dt.date(2025, 9, 17))
    assert (config.last_week, config.report_end) == (dt.date(2025, 9, 8), dt.date(2025, 9, 14))
    root = data_dir("sf0.001")
    assert jobs.incrementality_report_ols(spark, root, config=config).agg(F.max("week")).first()[0] == config.last_week
    week = dt.date(2025, 10, 27)
    row = (44, 2025, week, 0.5, 0.25, dt.datetime(2025, 11, 3))
    entered = spark.createDataFrame(
        [row], "week_num int, year_num int, week date, existing_lift double, converted_lift double, entered_at timestamp_ntz"
    )
    assert jobs.upsert_lifts(spark, root, entered=entered).where(F.col("week") == week).first().existing_lift == 0.5


def test_late_ride_stands_on_its_request_day(spark):
    ride = [(1, 7, dt.datetime(2025, 8, 5, 23), "north", False, "2025-08-09")]
    rides = spark.createDataFrame(
        ride, "activity_id long, entity_id long, requested_at timestamp_ntz, region string, is_program boolean, ds string"
    )
    classes = "activity_id long, profile_id long, program_type string, program_class string"
    times = "profile_id long, created_at timestamp_ntz, activated_at timestamp_ntz"
    cohorts = (
        "entity_id long, main_profile_id long, main_program_type string, main_program_class string, "
        "main_activated_at timestamp_ntz, signup_at timestamp_ntz, signup_after_launch boolean, "
        "first_activated_at timestamp_ntz, cohort string, subcohort string"
    )
    member = [(7, None, None, None, None, None, False, None, "existing", None)]
    labelled = facts.labelled_rides(
        rides,
        spark.createDataFrame([], classes),
        spark.createDataFrame([], times),
        spark.createDataFrame(member, cohorts),
        DEFAULT,
    )
    assert labelled.first().ds == dt.date(2025, 8, 5)


def test_activations_by_organisation_add_up(spark):
    root = data_dir("sf0.001")
    keys = ["week", "program_class", "activation_type"]
    by_org = jobs.weekly_activations_by_org(spark, root).groupBy(*keys).agg(F.sum("activations").alias("activations"))
    weekly = jobs.weekly_activations(spark, root)
    assert diff_frames(spark_frame(by_org), spark_frame(weekly)) is None
    complete = jobs.drop_incomplete_activations(spark, root)
    assert complete.count() == weekly.where("week is not null and program_class is not null").count()

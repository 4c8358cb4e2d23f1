"""Streaming jobs over files that arrive in batches, with restarts and late copies."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from launchlift import jobs
from launchlift.streaming import rides as streams
from tests.compare import diff_frames, spark_frame
from tests.conftest import data_dir


def _land(scratch: str, label: str):
    """Split the ride table into arrival files by day; a repeat arrives last."""
    table = pq.read_table(os.path.join(data_dir("sf0.001"), "activities.parquet"))
    table = table.sort_by("ds")
    n = table.num_rows
    chunks = [table.slice(i * n // 4, (i + 1) * n // 4 - i * n // 4) for i in range(4)]
    landing = os.path.join(scratch, label, "landing")
    os.makedirs(landing)
    repeat = chunks[0].slice(0, 50)
    return landing, chunks + [repeat]


def _run(spark, starter, landing, folder):
    rides = streams.read_ride_stream(spark, landing, max_files_per_trigger=1)
    starter(rides, f"{folder}/sink", f"{folder}/checkpoint").awaitTermination()


def test_qualifying_stream_has_no_loss_or_repeat_across_restarts(spark, scratch):
    landing, chunks = _land(scratch, "qualifying")
    folder = os.path.join(scratch, "qualifying", "out")
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, os.path.join(landing, f"part-{i}.parquet"))
        if i % 2 == 1 or i == len(chunks) - 1:
            _run(spark, streams.start_qualifying_sink, landing, folder)
    _run(spark, streams.start_qualifying_sink, landing, folder)
    got = spark_frame(streams.read_qualifying_sink(spark, f"{folder}/sink"))
    expected = spark_frame(jobs.qualifying_activities(spark, data_dir("sf0.001")))
    assert diff_frames(got, expected) is None


def test_weekly_program_stream_equals_batch_counts(spark, scratch):
    landing, chunks = _land(scratch, "weekly")
    folder = os.path.join(scratch, "weekly", "out")
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, os.path.join(landing, f"part-{i}.parquet"))
        if i % 2 == 1 or i == len(chunks) - 1:
            _run(spark, streams.start_weekly_program_rides, landing, folder)
    got = spark_frame(streams.read_weekly_program_rides(spark, f"{folder}/sink"))
    batch = jobs.weekly_distinct_riders_by_region(spark, data_dir("sf0.001"))
    expected = spark_frame(batch.where("kind = 'program'").select("week", "region", "rides"))
    assert diff_frames(got, expected) is None

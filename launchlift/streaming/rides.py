"""Keep qualifying rides and weekly program-ride counts current as files arrive.

Both jobs read ``activities`` as a file stream with the declared schema and
survive restarts from their checkpoint:

* ``start_qualifying_sink`` appends each micro-batch to a table partitioned
  by ``ds``.  A ride's copies are identical, so a ride already in the sink is
  recognised by (``ds``, ``activity_id``); the anti-join reads only the sink
  partitions of the days present in the batch.  Replaying a batch after a
  failure therefore adds nothing, and no unbounded state is kept.
* ``start_weekly_program_rides`` keeps the program rides the same way, and the weekly counts
  are taken from that table. A ride counts however late or out of order its file arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from launchlift.functions.dates import week_start
from launchlift.plans.facts import qualifying_condition
from launchlift.schemas import ACTIVITIES
from launchlift.sources.tables import read_stored

QUALIFYING_COLUMNS = ["activity_id", "entity_id", "requested_at", "region", "payment", "kind", "ds"]
QUALIFYING_SCHEMA = (
    "activity_id bigint, entity_id bigint, requested_at timestamp_ntz, region string, "
    "payment decimal(18,2), kind string, ds string"
)


def stream_source_path(root: str, name: str = "activities") -> str:
    """Where files of ``name`` arrive: the table's own file or folder, and files named after it."""
    return f"{root.rstrip('/')}/{name}*.parquet"


def read_ride_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Ride files as a stream with the declared schema."""
    reader = spark.readStream.schema(ACTIVITIES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def qualifying_rows(rides: DataFrame, since: str | None) -> DataFrame:
    """Qualifying rides (not yet deduplicated), marked program or personal."""
    if since is not None:
        rides = rides.where(F.col("ds") >= F.lit(since))
    return rides.where(qualifying_condition() & F.col("is_program").isNotNull()).select(
        "activity_id",
        "entity_id",
        "requested_at",
        "region",
        "payment",
        F.when(F.col("is_program"), F.lit("program")).otherwise(F.lit("personal")).alias("kind"),
        "ds",
    )


def _append_new_rides(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["activity_id"])
        stored = read_stored(batch.sparkSession, sink, "activity_id bigint, ds string")
        if stored is not None:
            # The days of one micro-batch are bounded by the calendar, and the
            # filter prunes the sink to those day partitions.
            days = [r[0] for r in fresh.select("ds").distinct().collect()]
            seen = stored.where(F.col("ds").isin(days))
            fresh = fresh.join(seen, ["ds", "activity_id"], "left_anti")
        fresh.write.mode("append").partitionBy("ds").parquet(sink)

    return write


def start_qualifying_sink(
    rides: DataFrame,
    sink: str,
    checkpoint: str,
    since: str | None = "2025-01-01",
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that keeps a deduplicated table of qualifying rides."""
    writer = (
        qualifying_rows(rides, since)
        .writeStream.foreachBatch(_append_new_rides(sink))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_qualifying_sink(spark: SparkSession, sink: str) -> DataFrame:
    """The qualifying ride table kept by :func:`start_qualifying_sink`."""
    return spark.read.schema(QUALIFYING_SCHEMA).parquet(sink).select(*QUALIFYING_COLUMNS)


def start_weekly_program_rides(
    rides: DataFrame,
    sink: str,
    checkpoint: str,
    since: str | None = "2025-01-01",
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that keeps the rides behind :func:`read_weekly_program_rides`."""
    counted = (F.col("is_program")) & F.col("requested_at").isNotNull()
    return start_qualifying_sink(rides.where(counted), sink, checkpoint, since, available_now)


def read_weekly_program_rides(spark: SparkSession, sink: str) -> DataFrame:
    """Current count of rides per (Monday week, region)."""
    return (
        read_qualifying_sink(spark, sink)
        .groupBy(week_start("requested_at").alias("week"), "region")
        .agg(F.count(F.lit(1)).alias("rides"))
    )

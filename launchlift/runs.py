"""Scheduled runs over stored tables: the weekly report, ride-table updates and missed history weeks.

Each run is dated and knows only the rows that had arrived before its date. Runs keep their tables in a
folder, write every table once and mark it as finished, so that a run that was cut short can be started
again, and a run that is repeated changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchlift.config import DEFAULT, LaunchConfig
from launchlift.functions.dates import iso_week, iso_year, week_start
from launchlift.operators.relational import shuffled
from launchlift.plans import arimax, facts, lifts
from launchlift.plans.restatements import WeeklyRuns
from launchlift.schemas import DAY_PARTITIONED
from launchlift.sources.sinks import replace_table, run_folder, write_csv, write_once, write_partitioned
from launchlift.sources.tables import Sources, read_stored, scan_since
from launchlift.study import RideStudy, Study

ACTIVATION_KEYS = ("activation_type",)
LABELS = ("program_class", "main_program_class", "cohort", "subcohort")


def weekly_report_run(
    spark: SparkSession,
    root: str,
    run_date: dt.date,
    entered: DataFrame | None = None,
    out: str | None = None,
    table: str | None = None,
    **parameters,
) -> DataFrame:
    """The weekly run of ``run_date``: reports every week from launch to the last complete one.

    ``entered`` has the lift rows typed in for this run. Lifts, labelled rides, models and report are stored
    below ``out`` in a folder of the run date; the report reads the stored rides, not the raw tables. It is
    also written as one CSV file, and replaces the report of the run before, in ``out``/report and in the
    catalog table ``table`` if one is named. ``parameters`` change fields of the study's configuration.
    """
    config = LaunchConfig.for_run(run_date, **parameters)
    out = out or run_folder(spark, "weekly")
    folder = f"{out}/run_date={run_date}"
    known = Sources(spark, root, before=str(run_date))
    lift_rows = write_once(spark, f"{folder}/lifts", lambda: lifts.upsert_lifts(known.lifts, entered))
    rides = write_once(spark, f"{folder}/rides", lambda: Study(known, config).activity_facts, ["ds"])
    study = RideStudy(known, rides, config, lift_rows)
    models = write_once(spark, f"{folder}/models", lambda: arimax.fit_models(study.series, ACTIVATION_KEYS, config))

    def report() -> DataFrame:
        return study.report(arimax.forecast(study.series, models, ACTIVATION_KEYS, config))

    result = write_once(spark, f"{folder}/report", report)
    write_csv(result, f"{folder}/report-csv", order_by=["week"])
    write_partitioned(result, f"{out}/report")
    if table is not None:
        replace_table(result, table)
    return result


# Missed history weeks -----------------------------------------------------------------


def catch_up_volume_history(
    spark: SparkSession, root: str, out: str | None = None, config: LaunchConfig = DEFAULT
) -> DataFrame:
    """Adds each missing week's managed ride volumes to the stored history, one dated run after another.

    The history is stored at ``out``, by week; it starts from the source table's distinct rows. Missing are
    the weeks after its latest one, up to ``config.history_end``. A week's run is dated the Monday after it
    and knows the rows that had arrived by then; weeks that are stored already keep their figures. What the
    runs knew of rides and riders is worked out for all of them at once, so that the raw tables are joined once.
    """
    path = out or run_folder(spark, "volume-history")
    columns = ["week", "week_num", "year_num", "cohort", "volume"]
    source = Sources(spark, root).volume_history.select(*columns).distinct()
    schema = source.schema
    write_once(spark, path, lambda: source, ["week"])

    def stored() -> DataFrame:
        return spark.read.schema(schema).parquet(f"{path}/rows").select(*columns)

    latest = stored().agg(F.max("week")).first()[0]
    week = config.launch if latest is None else max(config.launch, latest - dt.timedelta(latest.weekday() - 7))
    if week > config.history_end:
        return stored()
    first = week + dt.timedelta(7)
    last = first + dt.timedelta((config.history_end - week).days // 7 * 7)
    known = WeeklyRuns(Sources(spark, root, before=str(last)), config, first, last)
    folder = f"{path}/known/{uuid.uuid4().hex}"
    rides, riders = known.latest_weeks(lambda df, name: write_once(spark, f"{folder}/{name}", lambda: df))
    while week <= config.history_end:
        run_date = week + dt.timedelta(7)
        as_of = replace(config, report_end=run_date - dt.timedelta(1))
        study = Study(Sources(spark, root, before=str(run_date)), as_of)
        study.member_rides = rides.where((F.col("run") <= F.lit(run_date)) & (week_start("requested_at") == F.lit(week))).drop("run")
        study.cohorts = shuffled(riders.where(F.col("run") == F.lit(run_date)).drop("run"))
        rows = study.cohort_volumes().where(F.col("week") == F.lit(week)).select(
            "week", iso_week("week").alias("week_num"), iso_year("week").alias("year_num"), "cohort", "volume"
        )
        write_partitioned(rows, f"{path}/rows", ["week"], dynamic=True)
        week = run_date
    return stored()


# Labelled ride table ------------------------------------------------------------------


def _profile_state(first_rides: DataFrame, bounds: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """First ride and creation time per profile, merged with those known ``before``."""
    parts = first_rides.unionByName(bounds.select("profile_id", "created_at"), allowMissingColumns=True)
    if before is not None:
        parts = parts.unionByName(before)
    return parts.groupBy("profile_id").agg(F.min("first").alias("first"), F.min("created_at").alias("created_at"))


def _build_ride_table(spark: SparkSession, root: str, store: str, until: str, config: LaunchConfig) -> None:
    """The ride table and its state from all rows that arrived before ``until``."""
    study = Study(Sources(spark, root, before=until), config)
    write_once(spark, f"{store}/rides", lambda: study.activity_facts, ["ds"])
    write_once(spark, f"{store}/members/{until}", lambda: study.members)
    write_once(spark, f"{store}/profiles/{until}", lambda: _profile_state(study.profile_first_rides, study.event_bounds))


def _relabelled_riders(
    new: dict[str, DataFrame], known: Sources, rides: DataFrame, store: str, since: str, until: str, config: LaunchConfig
) -> tuple[DataFrame, DataFrame]:
    """Riders whose rides or labels the ``new`` rows may change, and the state of all profiles after them.

    These are the riders of rides with a new row, and all who ride on a profile whose first ride or
    creation time changes. A rider who becomes a member brings along earlier rides, so these are searched
    for first rides as well.
    """
    spark = known.spark
    # Late enterprise and tag rows say something of their rider only by a program ride that counts.
    touched = new["enterprise"].select("activity_id").union(new["tags"].select("activity_id")).distinct()
    program = scan_since(known.activities, config.activity_since).where(facts.qualifying_condition() & F.col("is_program"))
    riders = program.join(touched, "activity_id", "left_semi").select("entity_id").union(new["activities"].select("entity_id")).distinct()
    riders = write_once(spark, f"{store}/touched/{until}", lambda: riders)

    before = spark.read.parquet(f"{store}/members/{since}/rows")
    own = Study(known.with_tables(activities=known.activities.join(riders, "entity_id", "left_semi")), config)
    found = facts.program_members(own.recorded_program_rides)
    members = write_once(spark, f"{store}/members/{until}", lambda: before.union(found).distinct())
    joined = members.exceptAll(before)

    finished = known.enterprise
    parts = [
        new["enterprise"],
        finished.join(joined, "entity_id", "left_semi"),
        finished.join(new["tags"].select("activity_id"), "activity_id", "left_semi"),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    firsts = facts.profile_first_rides(known.tags, rows, members, config.activation_since)
    bounds = facts.profile_event_bounds(new["profile_events"], config.events_since)
    old = spark.read.parquet(f"{store}/profiles/{since}/rows")
    profiles = write_once(spark, f"{store}/profiles/{until}", lambda: _profile_state(firsts, bounds, old))
    changed = profiles.exceptAll(old).select("profile_id")
    users = rides.join(changed, "profile_id", "left_semi").select("entity_id")
    return riders.union(users).distinct(), profiles


def update_activity_facts(
    spark: SparkSession,
    root: str,
    store: str | None = None,
    first_until: str = "2026-01-05",
    until: str | None = None,
    config: LaunchConfig = DEFAULT,
) -> DataFrame:
    """Brings the labelled ride table in ``store`` up to date, and lists the rides that were added or relabelled.

    ``until`` is the day before which rows count, by default the day after the latest arrival. A store
    without a table gets one first, from the rows before ``first_until``. Only riders whom the new rows
    can affect are labelled again; the days on which one of their rides changed are then replaced. An
    update that was cut short goes on when started again, and repeating one leaves the table as it is.

    Returns ``activity_id``, ``entity_id``, ``change`` (``added`` or ``relabelled``), the four labels and the
    ride's sub-cohort before the update, as of the latest update. The table equals one built anew from all rows
    before ``until``, as long as users and organisations stay the same; if these change, start a new store.
    """
    store = store or run_folder(spark, "ride-table")
    versions = read_stored(spark, f"{store}/versions", "until string")
    since = versions.agg(F.max("until")).first()[0] if versions is not None else None
    if since is None:
        since = first_until
        _build_ride_table(spark, root, store, since, config)
        spark.createDataFrame([(since,)], "until string").write.mode("append").parquet(f"{store}/versions")
    if until is None:
        source = Sources(spark, root)
        latest = max(filter(None, (source.table(n).agg(F.max("ds")).first()[0] for n in DAY_PARTITIONED)), default=since)
        until = str(dt.date.fromisoformat(latest) + dt.timedelta(1))
    rides = spark.read.parquet(f"{store}/rides/rows")
    if until > since:
        known = Sources(spark, root, before=until)
        new = {name: known.table(name).where(F.col("ds") >= F.lit(since)) for name in DAY_PARTITIONED}
        riders, profiles = _relabelled_riders(new, known, rides, store, since, until, config)
        riders = write_once(spark, f"{store}/relabelled/{until}", lambda: riders)
        changes = write_once(
            spark, f"{store}/changes/{until}", lambda: ride_changes(rides, relabelled_rides(known, riders, profiles, config), riders)
        )
        replaced = write_once(spark, f"{store}/replaced/{until}", lambda: changed_days(rides, changes))  # dealt to days below
        write_partitioned(replaced, f"{store}/rides/rows", ["ds"], dynamic=True)
        spark.createDataFrame([(until,)], "until string").write.mode("append").parquet(f"{store}/versions")
        since = until
    schema = ride_changes(rides, rides, rides.select("entity_id")).schema
    changes = read_stored(spark, f"{store}/changes/{since}/rows", schema)
    if changes is None:  # nothing has arrived since the table was built
        changes = spark.createDataFrame([], schema)
    return changes.where("change <> 'updated'").select(*CHANGE_COLUMNS)


CHANGE_COLUMNS = ("activity_id", "entity_id", "change", *LABELS, "old_subcohort")


def relabelled_rides(known: Sources, riders: DataFrame, profiles: DataFrame, config: LaunchConfig) -> DataFrame:
    """Labelled rides of the given riders, with the profiles' state instead of all rides on them."""
    study = Study(known.with_tables(activities=known.activities.join(riders, "entity_id", "left_semi")), config)
    study.profile_first_rides = profiles.where("first is not null").select("profile_id", "first")
    study.event_bounds = profiles.select("profile_id", "created_at")
    return study.activity_facts


def ride_changes(old: DataFrame, new: DataFrame, riders: DataFrame) -> DataFrame:
    """Rides of ``new`` that ``old`` lacks or has with other values, with ``change`` and ``old_subcohort``."""
    columns = new.columns
    before = old.join(riders, "entity_id", "left_semi").select(
        F.col("activity_id").alias("old_id"), F.struct(*columns).alias("old")
    )
    both = new.join(before, F.col("activity_id") == F.col("old_id"), "left")
    same_labels = F.struct(*LABELS).eqNullSafe(F.struct(*(F.col(f"old.{c}").alias(c) for c in LABELS)))
    change = F.when(F.col("old_id").isNull(), "added").when(~same_labels, "relabelled").otherwise("updated")
    changed = both.where(F.col("old_id").isNull() | ~F.struct(*columns).eqNullSafe(F.col("old")))
    return changed.select(*columns, change.alias("change"), F.col("old.subcohort").alias("old_subcohort"))


def changed_days(rides: DataFrame, changes: DataFrame) -> DataFrame:
    """All rides of the days on which a ride changed, with the changes."""
    days = changes.select(F.col("ds").alias("day")).distinct()
    same_day = rides.join(F.broadcast(days), F.col("ds").eqNullSafe(F.col("day")), "left_semi")
    kept = same_day.join(changes.select("activity_id"), "activity_id", "left_anti")
    return kept.select(*rides.columns).unionByName(changes.select(*rides.columns))

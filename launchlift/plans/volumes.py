"""Weekly ride volumes of the managed launch cohorts.

All three cohorts are counted in one pass over the member rides: each ride is
bucketed to its Monday week and tested against its cohort's activation bound,
then one aggregation groups by (keys, cohort, week).  This replaces a range
join of weeks against rides (which Spark would plan as a nested loop) with an
equi-bucketing that is exact because the weeks are disjoint.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlift.config import LaunchConfig
from launchlift.functions.dates import calendar_columns, week_start
from launchlift.functions.labels import COHORTS
from launchlift.operators.relational import join_keys, running_sum

CUTOFFS = ("start_of_day", "end_of_day")


def managed_cohort_rides(
    member_rides: DataFrame,
    cohorts: DataFrame,
    config: LaunchConfig,
    program_only: bool = False,
    cohort_names: Sequence[str] = COHORTS,
) -> DataFrame:
    """Member rides of managed-main-profile riders of the launch cohorts, with week."""
    riders = cohorts.where(_managed(cohort_names)).select(
        "entity_id", "cohort", "main_program_class", "main_activated_at"
    )
    return labelled_cohort_rides(member_rides.join(riders, "entity_id"), config, program_only, cohort_names)


def _managed(cohort_names: Sequence[str]) -> F.Column:
    return (F.col("main_program_class") == "managed") & F.col("cohort").isin(*cohort_names)


def labelled_cohort_rides(
    rides: DataFrame, config: LaunchConfig, program_only: bool = False, cohort_names: Sequence[str] = COHORTS
) -> DataFrame:
    """The same from rides that carry their rider's labels already, so that no join is needed."""
    if program_only:
        rides = rides.where("is_program")
    day = F.to_date("requested_at")
    last_day = config.last_week + dt.timedelta(days=6)
    in_range = (day >= F.lit(config.launch)) & F.when(
        F.col("cohort") == "existing", day <= F.lit(config.report_end)
    ).otherwise(day <= F.lit(last_day))
    return rides.where(_managed(cohort_names) & in_range).withColumn("week", week_start("requested_at"))


def activation_bound(config: LaunchConfig, cutoff: str = "start_of_day") -> F.Column:
    """Converted and new riders count in a week once their main profile activated.

    The bound runs from the launch instant to the week's Sunday at 00:00
    (``start_of_day``) or to the end of that Sunday (``end_of_day``).
    """
    if cutoff not in CUTOFFS:
        raise ValueError(f"cutoff must be one of {CUTOFFS}")
    sunday = F.to_timestamp_ntz(F.date_add("week", 6))
    activated = F.col("main_activated_at")
    upper = activated <= sunday if cutoff == "start_of_day" else activated < sunday + F.expr(
        "INTERVAL 1 DAY"
    )
    bounded = (activated >= F.lit(config.launch_ts)) & upper
    return (F.col("cohort") == "existing") | F.coalesce(bounded, F.lit(False))


def report_frame(
    config: LaunchConfig,
    spark_df: DataFrame,
    keys_df: DataFrame | None = None,
    cohort_names: Sequence[str] = COHORTS,
) -> DataFrame:
    """Spine of (keys, cohort, week) for every report week, without a cross join."""
    base = keys_df if keys_df is not None else spark_df.sparkSession.range(1).drop("id")
    weeks = F.sequence(F.lit(config.launch), F.lit(config.last_week), F.expr("INTERVAL 7 DAYS"))
    return base.withColumn(
        "cohort", F.explode(F.array(*(F.lit(c) for c in cohort_names)))
    ).withColumn("week", F.explode(weeks))


def cohort_weekly_volumes(
    rides: DataFrame,
    config: LaunchConfig,
    keys: Sequence[str] = (),
    keys_df: DataFrame | None = None,
    cutoff: str = "start_of_day",
    cohort_names: Sequence[str] = COHORTS,
) -> DataFrame:
    """Weekly and running ride volume per (keys, cohort), empty weeks as 0.

    Rides are unique per ``activity_id`` and each falls in exactly one week,
    so a row count is the distinct ride count.
    """
    counted = (
        rides.where(activation_bound(config, cutoff))
        .groupBy(*keys, "cohort", "week")
        .agg(F.count(F.lit(1)).alias("volume"))
    )
    spine = report_frame(config, rides, keys_df, cohort_names)
    filled = join_keys(spine, counted, [*keys, "cohort", "week"], "left").withColumn(
        "volume", F.coalesce("volume", F.lit(0)).cast("long")
    )
    filled = running_sum(filled, "volume", "week", [*keys, "cohort"], name="cum_volume")
    filled = calendar_columns(filled, config.launch)
    return filled.select(
        *keys,
        "cohort",
        "week_num",
        "year_num",
        "week",
        "weeks_since_launch",
        "volume",
        F.col("cum_volume").cast("long"),
    )


def subcohort_weekly_volume(member_rides: DataFrame, cohorts: DataFrame, config: LaunchConfig) -> DataFrame:
    """Distinct rides and riders per (sub-cohort, week) from launch to report end."""
    day = F.to_date("requested_at")
    rides = member_rides.join(cohorts.select("entity_id", "subcohort"), "entity_id").where(
        day.between(F.lit(config.launch), F.lit(config.report_end))
    )
    return (
        rides.withColumn("week", week_start("requested_at"))
        .groupBy("subcohort", "week")
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.count_distinct("entity_id").alias("riders"),
        )
    )


def window_distinct_rides(
    member_rides: DataFrame,
    cohorts: DataFrame,
    config: LaunchConfig,
    cohort: str = "new",
) -> DataFrame:
    """One distinct ride count for the last report week of a managed cohort."""
    riders = cohorts.where(
        (F.col("cohort") == cohort)
        & (F.col("main_program_class") == "managed")
        & F.col("main_activated_at").between(
            F.lit(config.launch_ts), F.lit(dt.datetime.combine(config.report_end, dt.time()))
        )
    ).select("entity_id")
    day = F.to_date("requested_at")
    rides = member_rides.join(riders, "entity_id", "left_semi").where(
        day.between(F.lit(config.report_start), F.lit(config.report_end))
    )
    return rides.agg(F.count_distinct("activity_id").alias("rides"))

"""Weekly lifts estimated from the rides: managed riders against organic ones, each against their own past."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlift.config import LaunchConfig
from launchlift.functions.dates import iso_week, iso_year, week_spine, week_start
from launchlift.functions.numeric import safe_ratio
from launchlift.plans.volumes import report_frame

CLASSES = ("managed", "organic")
LIFTED = ("existing", "converted")
#: Standard errors on either side of an estimate that hold it in 95 of 100 cases.
BOUND = 1.96


def weekly_lifts(member_rides: DataFrame, cohorts: DataFrame, config: LaunchConfig) -> DataFrame:
    """Lift of managed over organic riders per ``week`` and ``cohort``, with 95 % bounds.

    A rider counts from the first Monday after the first activation. A class's growth is its riders' rides in
    the week over their weekly rides before the launch; the lift is by how much the managed class outgrew the
    organic one. The bounds come from how unevenly riders share in their class's rides. All three are null
    where a class has no rides in the week or before the launch.
    """
    since = dt.date.fromisoformat(config.activity_since)
    start = since + dt.timedelta(-since.weekday() % 7)
    weeks_before = (config.launch - start).days // 7

    week = week_start("requested_at")
    counted = member_rides.groupBy("entity_id", week.alias("week")).agg(F.count("*").cast("decimal(18,0)").alias("now"))
    before = counted.where((F.col("week") >= F.lit(start)) & (F.col("week") < F.lit(config.launch)))
    before = before.groupBy("entity_id").agg(F.sum("now").cast("decimal(18,0)").alias("past"))
    riders = (
        cohorts.where(F.col("cohort").isin(*LIFTED) & F.col("main_program_class").isin(*CLASSES))
        .where("first_activated_at is not null")
        .select(
            "entity_id",
            "cohort",
            F.col("main_program_class").alias("class"),
            F.greatest(F.lit(config.launch), F.date_add(week_start("first_activated_at"), 7)).alias("counts_from"),
        )
        .join(before, "entity_id", "left")
        .fillna({"past": 0})
    )

    # Squared shares are taken apart into sums, so riders without rides in a week need no row for it.
    group = ["cohort", "class", "week"]
    joiners = riders.groupBy("cohort", "class", "counts_from").agg(
        F.count("*").alias("riders"), F.sum("past").alias("past"), F.sum(F.col("past") * F.col("past")).alias("past2")
    )
    standing = week_spine(joiners, "counts_from", config.last_week).groupBy(*group).agg(
        *(F.sum(c).alias(c) for c in ("riders", "past", "past2"))
    )
    active = (
        counted.where(F.col("week").between(F.lit(config.launch), F.lit(config.last_week)))
        .join(riders, "entity_id")
        .where("week >= counts_from")
        .groupBy(*group)
        .agg(
            F.sum("now").alias("now"),
            F.sum(F.col("now") * F.col("now")).alias("now2"),
            F.sum(F.col("now") * F.col("past")).alias("both"),
        )
    )
    a, b = F.col("now").cast("double"), F.col("past").cast("double")
    unevenness = safe_ratio(F.col("now2"), a * a) - 2 * safe_ratio(F.col("both"), a * b) + safe_ratio(F.col("past2"), b * b)
    growth = standing.join(active, group, "left").select(
        *group, "riders", F.when(a * b > 0, a / (b / weeks_before)).alias("growth"), unevenness.alias("spread")
    )

    of = lambda name, column: F.max(F.when(F.col("class") == name, F.col(column)))
    pairs = growth.groupBy("cohort", "week").agg(
        *(of(name, column).alias(f"{name}_{column}") for name in CLASSES for column in ("riders", "growth", "spread"))
    )
    ratio = F.col("managed_growth") / F.col("organic_growth")
    error = BOUND * F.sqrt(F.greatest(F.lit(0.0), F.col("managed_spread") + F.col("organic_spread")))
    known = lambda value: F.when(ratio.isNotNull(), value)
    return report_frame(config, member_rides, cohort_names=LIFTED).join(pairs, ["cohort", "week"], "left").select(
        "week",
        "cohort",
        *(F.coalesce(f"{name}_riders", F.lit(0)).cast("long").alias(f"{name}_riders") for name in CLASSES),
        (ratio - 1).alias("lift"),
        known(ratio * F.exp(-error) - 1).alias("lower"),
        known(ratio * F.exp(error) - 1).alias("upper"),
    )


def lift_rows(estimates: DataFrame) -> DataFrame:
    """The estimates in the form of the lift table, as if entered on the Monday after each week."""
    of = lambda cohort: F.max(F.when(F.col("cohort") == cohort, F.col("lift"))).alias(f"{cohort}_lift")
    rows = estimates.groupBy("week").agg(*map(of, LIFTED))
    return rows.select(
        iso_week("week").alias("week_num"),
        iso_year("week").alias("year_num"),
        "week",
        *(f"{cohort}_lift" for cohort in LIFTED),
        F.date_add("week", 7).cast("timestamp_ntz").alias("entered_at"),
    )

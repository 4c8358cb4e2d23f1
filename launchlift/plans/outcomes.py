"""What the launch led to: how long won riders keep riding, and what their rides were worth."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlift.config import LaunchConfig
from launchlift.functions.dates import week_spine, week_start
from launchlift.operators.relational import join_keys
from launchlift.plans.volumes import activation_bound, report_frame

MEASURES = ("bookings", "net_revenue", "margin")


def activated_riders(cohorts: DataFrame, config: LaunchConfig) -> DataFrame:
    """Riders by the week of their first activation, from the first whole week of the activity period."""
    since = dt.date.fromisoformat(config.activity_since)
    first = since + dt.timedelta(days=-since.weekday() % 7)
    return cohorts.select(
        "entity_id", week_start("first_activated_at").alias("activation_week"), "subcohort"
    ).where(F.col("activation_week").between(F.lit(first), F.lit(config.last_week)))


def activation_retention(member_rides: DataFrame, riders: DataFrame, config: LaunchConfig) -> DataFrame:
    """Share of each (activation week, sub-cohort) that takes program rides in each later week.

    Rides are counted per rider and week before riders are joined, so a rider with very many rides
    is one row per week by then.
    """
    group = ["activation_week", "subcohort"]
    weekly = (
        member_rides.where("is_program and requested_at is not null")
        .groupBy("entity_id", week_start("requested_at").alias("week"))
        .agg(F.count("*").alias("rides"))
    )
    active = (
        weekly.join(riders, "entity_id")
        .groupBy(*group, "week")
        .agg(F.count("*").alias("active_riders"), F.sum("rides").alias("rides"))
    )
    sizes = riders.groupBy(*group).agg(F.count("*").alias("riders"))
    spine = week_spine(sizes, "activation_week", config.last_week)
    filled = join_keys(spine, active, [*group, "week"], "left").fillna(0, ["active_riders", "rides"])
    return filled.select(
        *group,
        (F.datediff("week", "activation_week") / 7).cast("int").alias("weeks_since"),
        "riders",
        "active_riders",
        "rides",
        (F.col("active_riders") / F.col("riders")).alias("retention"),
    )


def incremental_value(
    cohort_rides: DataFrame, financials: DataFrame, report: DataFrame, config: LaunchConfig
) -> DataFrame:
    """Weekly amounts of each managed cohort's rides, and the part of its incremental rides.

    ``financials`` has one row per ride. An incremental ride is worth the average ride of its week and
    cohort; the part is null where the report has no incremental rides or the week has no rides.
    """
    counted = (
        cohort_rides.where(activation_bound(config))
        .select("activity_id", "cohort", "week")
        .join(financials, "activity_id", "left")
        .groupBy("cohort", "week")
        .agg(F.count("*").alias("rides"), *(F.sum(m).alias(m) for m in MEASURES))
    )
    gained = report.select(
        "week",
        F.explode(
            F.create_map(
                F.lit("existing"), F.col("existing_inc"),
                F.lit("converted"), F.col("converted_inc_cf") + F.col("converted_inc_addl"),
                F.lit("new"), F.col("new_inc_cf") + F.col("new_inc_addl"),
            )
        ).alias("cohort", "inc_rides"),
    )
    rows = report_frame(config, cohort_rides).join(counted, ["cohort", "week"], "left").join(gained, ["cohort", "week"], "left")
    amounts = {m: F.coalesce(m, F.lit(0)).cast("decimal(38,2)") for m in MEASURES}
    share = F.when(F.col("rides") > 0, F.col("inc_rides") / F.col("rides"))
    return rows.select(
        "week",
        "cohort",
        F.coalesce("rides", F.lit(0)).cast("long").alias("rides"),
        *(amount.alias(m) for m, amount in amounts.items()),
        F.col("inc_rides").cast("long").alias("inc_rides"),
        *((amount.cast("double") * share).alias(f"inc_{m}") for m, amount in amounts.items()),
    )

"""Weekly activation counts and the wide series the counterfactual models read."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlift.functions.labels import CLASSES
from launchlift.operators.series import fill_weeks, pivot_classes


def weekly_activations(latest: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Members per (keys, week, program class, activation type).

    ``latest`` holds one row per member (and key), so a row count equals the
    distinct member count.  Null week and null class are groups of their own.
    """
    return latest.groupBy(*keys, "week", "program_class", "activation_type").agg(
        F.count(F.lit(1)).alias("activations")
    )


def entity_program_regions(member_rides: DataFrame) -> DataFrame:
    """Distinct (entity, region) of member program rides; null region kept."""
    return member_rides.where(F.col("is_program")).select("entity_id", "region").distinct()


def latest_by_region(latest: DataFrame, regions: DataFrame) -> DataFrame:
    """Repeat each member's activation once for every region it rides in."""
    return latest.join(regions, "entity_id")


def activation_series(
    weekly: DataFrame, last_week: dt.date, keys: Sequence[str] = ()
) -> DataFrame:
    """Wide managed/organic series per (keys, activation type), gaps filled with 0."""
    series_keys = [*keys, "activation_type"]
    dated = weekly.where(F.col("week").isNotNull() & (F.col("week") <= F.lit(last_week)))
    # Every (series, week) with any row appears here, whatever its class, so a
    # series starts at its first week with a row.
    wide = pivot_classes(dated, series_keys, "program_class", "activations", CLASSES)
    filled = fill_weeks(wide, series_keys, last_week, CLASSES)
    return filled.select(*series_keys, "week", "managed", "organic")


def control_totals(series: DataFrame, weekly: DataFrame, last_week: dt.date) -> DataFrame:
    """Wide-series totals beside the long counts they must reconcile with."""
    wide = series.groupBy("activation_type").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.sum("managed").alias("managed_total"),
        F.sum("organic").alias("organic_total"),
    )
    dated = weekly.where(F.col("week").isNotNull() & (F.col("week") <= F.lit(last_week)))
    long = dated.groupBy("activation_type").agg(
        F.coalesce(
            F.sum(F.when(F.col("program_class") == "managed", F.col("activations"))), F.lit(0)
        ).alias("long_managed"),
        F.coalesce(
            F.sum(F.when(F.col("program_class") == "organic", F.col("activations"))), F.lit(0)
        ).alias("long_organic"),
    )
    return wide.join(long, "activation_type", "left").select(
        "activation_type",
        F.col("weeks").cast("long"),
        F.col("managed_total").cast("long"),
        F.col("organic_total").cast("long"),
        F.coalesce("long_managed", F.lit(0)).cast("long").alias("long_managed"),
        F.coalesce("long_organic", F.lit(0)).cast("long").alias("long_organic"),
    )


def assert_reconciled(totals: DataFrame) -> None:
    """Raise when the wide series totals differ from the long weekly counts.

    ``totals`` has one row per activation type, so collecting it is bounded.
    """
    bad = totals.where(
        (F.col("managed_total") != F.col("long_managed"))
        | (F.col("organic_total") != F.col("long_organic"))
    ).collect()
    if bad:
        raise ValueError(f"activation series do not reconcile: {[r.asDict() for r in bad]}")

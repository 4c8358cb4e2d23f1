"""Weekly series operators: gap filling, pivots, lags and positions.

A series is identified by ``keys`` (activation type, region, ...) and ordered
by its ``week`` column, never by row position.  Windows are partitioned by the
series keys, and every series is bounded by the calendar (one row per week).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from launchlift.functions.dates import week_spine
from launchlift.operators.relational import join_keys


def pivot_classes(
    long: DataFrame,
    keys: Sequence[str],
    column: str,
    value: str,
    values: Sequence[str],
    week: str = "week",
) -> DataFrame:
    """Long to wide over a fixed list of ``values``; absent cells are null."""
    aggs = [
        F.sum(F.when(F.col(column) == F.lit(v), F.col(value))).alias(v) for v in values
    ]
    return long.groupBy(*keys, week).agg(*aggs)


def fill_weeks(
    wide: DataFrame,
    keys: Sequence[str],
    last_week: dt.date,
    fill: Sequence[str],
    week: str = "week",
) -> DataFrame:
    """Every Monday from each series' first week through ``last_week``.

    Weeks after ``last_week`` are dropped and missing weeks get 0 in ``fill``.
    """
    bounds = wide.groupBy(*keys).agg(F.min(week).alias("_first"))
    spine = week_spine(bounds, "_first", last_week, week).drop("_first")
    out = join_keys(spine, wide, [*keys, week], "left")
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in fill})


def add_lags(
    df: DataFrame,
    column: str,
    lags: Sequence[int],
    keys: Sequence[str],
    week: str = "week",
) -> DataFrame:
    """Lagged copies of ``column``; the first rows take the first later lag value."""
    w = Window.partitionBy(*keys).orderBy(week)
    ahead = w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    out = df
    for k in lags:
        name = f"{column}_lag{k}"
        out = out.withColumn(name, F.lag(column, k).over(w))
        out = out.withColumn(name, F.first(name, ignorenulls=True).over(ahead))
    return out


def series_position(
    df: DataFrame, keys: Sequence[str], launch: dt.date, week: str = "week"
) -> DataFrame:
    """Zero-based step of each week and the number of pre-launch weeks."""
    ordered = Window.partitionBy(*keys).orderBy(week)
    whole = Window.partitionBy(*keys)
    return df.withColumns(
        {
            "step": (F.row_number().over(ordered) - 1).cast("long"),
            "pre_launch_weeks": F.count(F.when(F.col(week) < F.lit(launch), 1))
            .over(whole)
            .cast("long"),
        }
    )

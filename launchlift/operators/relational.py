"""Keyed relational operators shared by the pipelines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order``.

    ``order`` must be a total order within a key (end it with a unique column)
    so that the choice does not depend on the data layout.  Catalyst plans the
    ``row_number() == 1`` filter as a per-partition group limit before the
    shuffle, so each key contributes one candidate per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def running_sum(
    df: DataFrame,
    column: str,
    order: str,
    keys: Sequence[str] = (),
    name: str | None = None,
    keep_null_rows: bool = False,
) -> DataFrame:
    """Running sum of ``column`` in ``order`` within ``keys``.

    With ``keep_null_rows`` a row whose value is null stays null while later
    rows keep summing the non-null values.  Apply it to weekly rows only: a
    series is bounded by the calendar, so each key is one small window.
    """
    w = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.sum(column).over(w)
    if keep_null_rows:
        total = F.when(F.col(column).isNotNull(), total)
    return df.withColumn(name or f"cum_{column}", total)


def join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where a null key matches a null key.

    Series keys such as ``region`` may be null, and null is a group of its
    own.  Spark plans ``<=>`` as an ordinary hash or sort-merge join key.
    """
    keys = list(keys)
    renamed = {k: f"_right_{k}" for k in keys}
    r = right.select(
        *(F.col(k).alias(renamed[k]) for k in keys), *(c for c in right.columns if c not in keys)
    )
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[renamed[k]])
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*renamed.values())


def shuffled(df: DataFrame) -> DataFrame:
    """The same rows, never broadcast in a join.

    Spark takes a table for small by its files. Those hold dates and ids in a few bytes, and a row that is exploded
    to many counts once, so a table of millions of riders or rides may pass for small and fill the driver's memory.
    """
    return df.hint("merge")


def join_windows(df: DataFrame, day: str, windows: DataFrame, start: str, end: str, bin_days: int = 28) -> DataFrame:
    """Pairs each row with every window whose days, ``start`` to ``end`` inclusive, hold its ``day``.

    Windows may overlap. Both sides are dealt to bins of ``bin_days`` days, a window to all that it touches, and
    joined on the bin, so this is no nested-loop join. Rows without a day and windows without a bound match nothing.
    """
    number = lambda c: F.floor(F.datediff(F.col(c), F.lit("1970-01-01").cast("date")) / bin_days)
    touched = F.when(F.col(start) <= F.col(end), F.sequence(number(start), number(end)))
    binned = windows.withColumn("_bin", F.explode(touched))
    inside = F.col(day).between(F.col(start), F.col(end))
    return df.withColumn("_bin", number(day)).join(binned, "_bin").where(inside).drop("_bin")

"""Calendar expressions.  All weeks are Monday weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(c: str | Column) -> Column:
    """Monday on or before the date of ``c`` (a date or a timestamp), as a date."""
    return F.trunc(F.to_date(_col(c)), "week")


def iso_text(c: str | Column) -> Column:
    """The date of ``c`` as text, year first (2025-08-04), in which form text order is day order."""
    return F.date_format(F.to_date(_col(c)), "yyyy-MM-dd")


def iso_week(c: str | Column) -> Column:
    """ISO week number of a date."""
    return F.weekofyear(_col(c))


def iso_year(c: str | Column) -> Column:
    """ISO week-year of a date: 2025-12-29 lies in week 1 of 2026."""
    return F.extract(F.lit("YEAROFWEEK"), _col(c)).cast("int")


def weeks_since(start: dt.date, c: str | Column) -> Column:
    """Whole weeks from ``start`` to the date ``c``, truncated towards zero."""
    days = F.datediff(_col(c), F.lit(start))
    return (F.when(days >= 0, F.floor(days / 7)).otherwise(F.ceil(days / 7))).cast("long")


def is_monday(c: str | Column) -> Column:
    return F.dayofweek(_col(c)) == 2


def on_or_after(c: str | Column, bound: dt.datetime | dt.date) -> Column:
    """``c >= bound``, false when ``c`` is null."""
    return F.coalesce(_col(c) >= F.lit(bound), F.lit(False))


def week_spine(
    df: DataFrame,
    start: str | Column | dt.date,
    end: str | Column | dt.date,
    name: str = "week",
) -> DataFrame:
    """One row per Monday from ``start`` through ``end`` for each row of ``df``.

    ``df`` carries the series keys (one row per series); both bounds may be
    columns of it.  An empty range gives no rows instead of failing.
    """
    lo = F.lit(start) if isinstance(start, dt.date) else _col(start)
    hi = F.lit(end) if isinstance(end, dt.date) else _col(end)
    weeks = F.when(
        lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 7 DAYS"))
    ).otherwise(F.array().cast("array<date>"))
    return df.withColumn(name, F.explode(weeks))


def calendar_columns(df: DataFrame, launch: dt.date, week: str = "week") -> DataFrame:
    """Add ISO week number, ISO week-year and whole weeks since launch."""
    return df.withColumns(
        {
            "week_num": iso_week(week),
            "year_num": iso_year(week),
            "weeks_since_launch": weeks_since(launch, week),
        }
    )

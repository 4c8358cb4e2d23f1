"""Maintenance of the hand-entered weekly lift table and the volume history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from launchlift.functions.dates import is_monday, iso_week, iso_year

LIFT_COLUMNS = ["week_num", "year_num", "week", "existing_lift", "converted_lift", "entered_at"]


def valid_week_key() -> F.Column:
    """A Monday whose week number and year are its ISO week and ISO week-year."""
    ok = (
        is_monday("week")
        & (F.col("week_num") == iso_week("week"))
        & (F.col("year_num") == iso_year("week"))
    )
    return F.coalesce(ok, F.lit(False))


def _ranked_valid(lifts: DataFrame) -> DataFrame:
    """Distinct valid rows ranked within their week: latest entry, then greater lifts."""
    valid = lifts.select(*LIFT_COLUMNS).distinct().where(valid_week_key())
    w = Window.partitionBy("week").orderBy(
        F.col("entered_at").desc_nulls_last(),
        F.col("existing_lift").desc_nulls_last(),
        F.col("converted_lift").desc_nulls_last(),
    )
    whole = Window.partitionBy("week")
    return valid.withColumns(
        {
            "_rank": F.row_number().over(w),
            "_latest": F.max("entered_at").over(whole),
        }
    )


def resolve_lifts(lifts: DataFrame) -> DataFrame:
    """One row per week: the latest valid entry (upsert semantics).

    The table holds one row per calendar week, so it is bounded by the
    calendar and safe to broadcast into weekly joins.
    """
    return _ranked_valid(lifts).where("_rank = 1").select(*LIFT_COLUMNS)


def validate_lifts(lifts: DataFrame) -> DataFrame:
    """Distinct lift rows that the upsert sets aside, with the reason."""
    distinct = lifts.select(*LIFT_COLUMNS).distinct()
    bad = distinct.where(~valid_week_key()).withColumn("reason", F.lit("bad_week"))
    ranked = _ranked_valid(lifts).where("_rank > 1")
    lost = ranked.withColumn(
        "reason",
        F.when(F.col("entered_at") < F.col("_latest"), F.lit("superseded")).otherwise(
            F.lit("conflict")
        ),
    ).select(*LIFT_COLUMNS, "reason")
    return bad.unionByName(lost)


def append_lifts_distinct(existing: DataFrame, entered: DataFrame | None = None) -> DataFrame:
    """Older maintenance: append entered rows and keep every distinct row."""
    rows = existing.select(*LIFT_COLUMNS)
    if entered is not None:
        rows = rows.unionByName(entered.select(*LIFT_COLUMNS))
    return rows.distinct()


def upsert_lifts(existing: DataFrame, entered: DataFrame | None = None) -> DataFrame:
    """Append entered rows and resolve to one row per week."""
    rows = existing.select(*LIFT_COLUMNS)
    if entered is not None:
        rows = rows.unionByName(entered.select(*LIFT_COLUMNS))
    return resolve_lifts(rows)


def refresh_history(
    history: DataFrame, window_rows: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Stored history outside ``[start, end]`` plus the freshly computed window.

    Stored rows inside the window are replaced whatever their values or
    repeats, so running the job again with its output as history is a no-op.
    """
    cols = ["week", "week_num", "year_num", "cohort", "volume"]
    kept = (
        history.select(*cols)
        .distinct()
        .where(~F.coalesce(F.col("week").between(F.lit(start), F.lit(end)), F.lit(False)))
    )
    fresh = window_rows.where(F.col("week").between(F.lit(start), F.lit(end))).select(*cols)
    return kept.unionByName(fresh)

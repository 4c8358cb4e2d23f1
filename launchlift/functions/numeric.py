"""Rounding and division rules of the attribution arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column) -> Column:
    """Round to a whole number with ties to even (2.5 -> 2, 3.5 -> 4), as long."""
    return F.bround(c, 0).cast("long")


def safe_ratio(a: Column, b: Column) -> Column:
    """True division; null when the divisor is zero or null."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def lift_share(lift: Column) -> Column:
    """Share of observed volume that a lift ``L`` adds: 1 - 1 / (1 + L)."""
    return F.lit(1.0) - safe_ratio(F.lit(1.0), F.lit(1.0) + lift)

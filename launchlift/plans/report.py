"""Attribution of observed rides to the launch, and the weekly report.

Per week: the excess share ``s`` of managed activations over the
counterfactual, and the entered lifts ``Le`` (existing riders) and ``Lc``
(converted riders), turn observed volume ``v`` into incremental rides:

* existing: ``R((1 - 1/(1 + Le)) * v)``
* converted: ``cf = R(v * (1 - s))``, ``addl = v - cf``, then ``Le`` applies to
  ``cf`` and ``Lc`` to ``addl``
* new: the same split; ``Le`` applies to ``cf`` and all of ``addl`` counts.

``R`` rounds halves to even, or is the identity when ``rounding=False``.
Every input here is weekly (one row per week and series), so the joins are on
small calendar-bounded tables and the running sums are per-series windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlift.config import LaunchConfig
from launchlift.functions.numeric import lift_share, round_half_even, safe_ratio
from launchlift.operators.relational import join_keys, running_sum

REPORT_COLUMNS = [
    "week_num",
    "year_num",
    "week",
    "weeks_since_launch",
    "existing_volume",
    "existing_cum_volume",
    "existing_lift",
    "existing_inc",
    "converted_volume",
    "converted_cum_volume",
    "converted_lift",
    "converted_cf",
    "converted_addl",
    "converted_inc_cf",
    "converted_inc_addl",
    "new_volume",
    "new_cum_volume",
    "new_cf",
    "new_addl",
    "new_inc_cf",
    "new_inc_addl",
    "total_inc",
    "total_observed",
    "cum_inc",
    "cum_observed",
    "cum_baseline",
    "progress",
]


def _rounder(rounding: bool):
    if rounding:
        return round_half_even
    return lambda c: c.cast("double")


def excess_share(
    counterfactual: DataFrame, keys: Sequence[str] = (), rounding: bool = True
) -> DataFrame:
    """Excess of actual over predicted activations, and its share of actual."""
    if rounding:
        pred = round_half_even(F.col("predicted"))
        diff = F.col("actual") - pred
        excess = F.when(diff > 0, diff).otherwise(F.lit(0)).cast("long")
    else:
        pred = F.col("predicted").cast("double")
        diff = F.col("actual").cast("double") - pred
        excess = F.when(diff > 0, diff).otherwise(F.lit(0.0))
    out = counterfactual.select(
        *keys,
        "activation_type",
        "week",
        "actual",
        pred.alias("predicted_rounded"),
        excess.alias("excess"),
    )
    return out.withColumn("share", safe_ratio(F.col("excess"), F.col("actual")))


def weekly_frame(volumes: DataFrame, shares: DataFrame, lifts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Volumes of the three cohorts, NP/PP shares and lifts side by side per week."""
    wide = volumes.groupBy(*keys, "week_num", "year_num", "week", "weeks_since_launch").agg(
        *(
            F.max(F.when(F.col("cohort") == c, F.col(m))).alias(f"{c}_{n}")
            for c in ("existing", "converted", "new")
            for m, n in (("volume", "volume"), ("cum_volume", "cum_volume"))
        )
    )
    share_wide = shares.groupBy(*keys, "week").agg(
        F.max(F.when(F.col("activation_type") == "PP", F.col("share"))).alias("pp_share"),
        F.max(F.when(F.col("activation_type") == "NP", F.col("share"))).alias("np_share"),
    )
    weekly_lifts = lifts.select("week", "existing_lift", "converted_lift")
    return join_keys(wide, share_wide, [*keys, "week"], "left").join(weekly_lifts, "week", "left")


def attribute(frame: DataFrame, rounding: bool = True) -> DataFrame:
    """Add the counterfactual split and incremental rides of every cohort."""
    R = _rounder(rounding)
    le, lc = F.col("existing_lift"), F.col("converted_lift")
    share_e = lift_share(le)
    out = frame.withColumn("existing_inc", R(share_e * F.col("existing_volume")))
    out = out.withColumn(
        "converted_cf", R(F.col("converted_volume") * (F.lit(1.0) - F.col("pp_share")))
    )
    out = out.withColumn("converted_addl", F.col("converted_volume") - F.col("converted_cf"))
    out = out.withColumns(
        {
            "converted_inc_cf": R(share_e * F.col("converted_cf")),
            "converted_inc_addl": R(lift_share(lc) * F.col("converted_addl")),
        }
    )
    out = out.withColumn("new_cf", R(F.col("new_volume") * (F.lit(1.0) - F.col("np_share"))))
    out = out.withColumn("new_addl", F.col("new_volume") - F.col("new_cf"))
    return out.withColumns(
        {"new_inc_cf": R(share_e * F.col("new_cf")), "new_inc_addl": F.col("new_addl")}
    )


def totals_and_progress(
    df: DataFrame, target: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Weekly totals, running totals, baseline and progress to target."""
    parts: list[Column] = [
        F.col(c)
        for c in (
            "existing_inc",
            "converted_inc_cf",
            "converted_inc_addl",
            "new_inc_cf",
            "new_inc_addl",
        )
    ]
    total: Column = parts[0]
    for p in parts[1:]:
        total = total + p
    out = df.withColumns(
        {
            "total_inc": total,
            "total_observed": F.col("existing_volume")
            + F.col("converted_volume")
            + F.col("new_volume"),
        }
    )
    out = running_sum(out, "total_inc", "week", keys, name="cum_inc", keep_null_rows=True)
    out = running_sum(out, "total_observed", "week", keys, name="cum_observed")
    return out.withColumns(
        {
            "cum_baseline": F.col("cum_observed") - F.col("cum_inc"),
            "progress": safe_ratio(F.col("cum_inc"), F.lit(float(target))),
        }
    )


def incrementality_report(
    volumes: DataFrame,
    counterfactual: DataFrame,
    lifts: DataFrame,
    config: LaunchConfig,
    keys: Sequence[str] = (),
    rounding: bool = True,
) -> DataFrame:
    """The weekly report: observed, baseline and incremental rides per cohort.

    ``volumes`` is the long (keys, cohort, week) output of the cohort volume
    pass, ``counterfactual`` the (keys, activation_type, week, actual,
    predicted) forecast and ``lifts`` the resolved one-row-per-week lifts.
    """
    shares = excess_share(counterfactual, keys, rounding)
    frame = weekly_frame(volumes, shares, lifts, keys)
    report = totals_and_progress(attribute(frame, rounding), config.target, keys)
    typed = report.select(*keys, *REPORT_COLUMNS)
    if rounding:
        longs = [
            c
            for c in REPORT_COLUMNS
            if c not in ("week_num", "year_num", "week", "existing_lift", "converted_lift", "progress")
        ]
        typed = typed.withColumns({c: F.col(c).cast("long") for c in longs})
    return typed

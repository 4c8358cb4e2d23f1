"""Least-squares counterfactual: managed activations on organic, per series.

The fit is one aggregation per series over exact integer sums, so it runs as
a single partial-then-final aggregate however many series there are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchlift.operators.relational import join_keys

EXACT = "decimal(38,0)"


def training_rows(series: DataFrame, launch: dt.date, launch_in_train: bool = True) -> DataFrame:
    """Weeks before the launch, or up to and including it."""
    bound = F.col("week") <= F.lit(launch) if launch_in_train else F.col("week") < F.lit(launch)
    return series.where(bound)


def fit_ols(
    train: DataFrame, keys: Sequence[str], y: str = "managed", x: str = "organic"
) -> DataFrame:
    """Slope and intercept of ``y`` on ``x`` with an intercept, per series.

    The normal equations use exact integer sums, so the coefficients do not
    depend on summation order.  A constant regressor gives slope 0 and the
    mean of ``y``.
    """
    sums = train.groupBy(*keys).agg(
        *(total.alias(name) for name, total in line_sums(y, x).items()), F.max("week").alias("train_end")
    )
    return with_line(sums).select(*keys, F.col("n").cast("long").alias("n_obs"), "slope", "intercept", "train_end")


def line_sums(y: str, x: str) -> dict[str, Column]:
    """The exact sums that a line of ``y`` on ``x`` follows from."""
    xs, ys = F.col(x).cast(EXACT), F.col(y).cast(EXACT)
    return {
        "n": F.sum(F.lit(1).cast(EXACT)),
        "sx": F.sum(xs),
        "sy": F.sum(ys),
        "sxx": F.sum(xs * xs),
        "sxy": F.sum(xs * ys),
    }


def with_line(sums: DataFrame) -> DataFrame:
    """Adds ``slope`` and ``intercept`` to rows that hold the sums of :func:`line_sums`."""
    num = (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")).cast("double")
    den = (F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")).cast("double")
    slope = F.when(den == 0, F.lit(0.0)).otherwise(num / den)
    return sums.withColumn("slope", slope).withColumn(
        "intercept",
        (F.col("sy").cast("double") - F.col("slope") * F.col("sx").cast("double"))
        / F.col("n").cast("double"),
    )


def predict_ols(
    series: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    launch: dt.date,
    launch_in_train: bool = True,
) -> DataFrame:
    """Prediction and error for every week, split train/test at the launch."""
    scored = join_keys(series, models.select(*keys, "slope", "intercept"), keys)
    in_train = F.col("week") <= F.lit(launch) if launch_in_train else F.col("week") < F.lit(launch)
    predicted = F.col("intercept") + F.col("slope") * F.col("organic").cast("double")
    return scored.select(
        *keys,
        "week",
        F.when(in_train, F.lit("train")).otherwise(F.lit("test")).alias("split"),
        F.col("managed").cast("long").alias("actual"),
        predicted.alias("predicted"),
    ).withColumn("error", F.col("actual") - F.col("predicted"))


def regression_metrics(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """MAE, MSE, RMSE and R^2 = 1 - SSE/SST per series and split.

    SST uses deviations from the group mean, so an out-of-sample R^2 can be
    negative; it is null when the actuals are constant.
    """
    group = [*keys, "split"]
    mean = F.avg(F.col("actual").cast("double")).over(Window.partitionBy(*group))
    dev = scored.withColumn("_dev", F.col("actual") - mean)
    agg = dev.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs("error")).alias("mae"),
        F.avg(F.col("error") * F.col("error")).alias("mse"),
        F.sum(F.col("error") * F.col("error")).alias("_sse"),
        F.sum(F.col("_dev") * F.col("_dev")).alias("_sst"),
    )
    return agg.select(
        *group,
        F.col("n").cast("long"),
        "mae",
        "mse",
        F.sqrt("mse").alias("rmse"),
        F.when(F.col("_sst") == 0, F.lit(None).cast("double"))
        .otherwise(F.lit(1.0) - F.col("_sse") / F.col("_sst"))
        .alias("r2"),
    )


def counterfactual(
    series: DataFrame, models: DataFrame, keys: Sequence[str], launch: dt.date, last_week: dt.date
) -> DataFrame:
    """Actual and predicted managed activations for post-launch weeks."""
    post = series.where(F.col("week").between(F.lit(launch), F.lit(last_week)))
    scored = join_keys(post, models.select(*keys, "slope", "intercept"), keys)
    return scored.select(
        *keys,
        "week",
        F.col("managed").cast("long").alias("actual"),
        (F.col("intercept") + F.col("slope") * F.col("organic").cast("double")).alias(
            "predicted"
        ),
    )

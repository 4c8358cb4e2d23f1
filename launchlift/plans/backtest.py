"""How far the counterfactual models err where there is no launch effect.

Both models forecast weeks before the launch from every earlier week that has enough history. A line's
sums up to each origin are running sums over the series, so all lines follow from one window. ARIMAX models
are fitted in blocks of neighbouring origins, each fit starting near the one before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from launchlift.config import LaunchConfig
from launchlift.operators import arimax as estimator
from launchlift.operators.relational import join_keys
from launchlift.plans.ols import line_sums, with_line

#: Weeks before an origin, weeks forecast from it, and origins that one task fits in a row.
HISTORY_WEEKS = 52
HORIZON_WEEKS = 22
BLOCK_ORIGINS = 20


def with_origins(series: DataFrame, keys: Sequence[str], config: LaunchConfig) -> DataFrame:
    """Weeks before the launch with their number ``step``, and whether they are origins."""
    step = F.row_number().over(Window.partitionBy(*keys).orderBy("week")) - 1
    before = series.where(F.col("week") < F.lit(config.launch)).select(*keys, "week", "managed", "organic")
    return before.withColumn("step", step).withColumn("is_origin", F.col("step") >= HISTORY_WEEKS)


def line_forecasts(weeks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Forecasts of the least-squares line of managed on organic, fitted to the weeks before each origin."""
    earlier = Window.partitionBy(*keys).orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    sums = weeks.select(*keys, "week", "is_origin", *(t.over(earlier).alias(n) for n, t in line_sums("managed", "organic").items()))
    lines = with_line(sums.where("is_origin")).select(
        *keys,
        F.col("week").alias("origin"),
        "slope",
        "intercept",
        F.explode(F.expr(f"sequence(week, date_add(week, {7 * (HORIZON_WEEKS - 1)}), interval 7 days)")).alias("week"),
    )
    scored = join_keys(lines, weeks.select(*keys, "week", "organic"), [*keys, "week"])
    predicted = F.col("intercept") + F.col("slope") * F.col("organic").cast("double")
    return scored.select(*keys, "origin", "week", predicted.alias("predicted"))


def arimax_forecasts(weeks: DataFrame, keys: Sequence[str], config: LaunchConfig) -> DataFrame:
    """Forecasts of the regression with autoregressive errors, fitted to the weeks before each origin.

    A group is one series, bounded by the calendar, with one block of its origins.
    """
    keys = list(keys)
    orders = {name: (p, d) for name, p, d in config.arimax_orders}
    last = F.max("step").over(Window.partitionBy(*keys))
    first_block = HISTORY_WEEKS // BLOCK_ORIGINS
    blocks = weeks.withColumn("last", last).where(F.col("last") >= HISTORY_WEEKS).select(
        *keys, "week", "managed", "organic", "step", "is_origin",
        F.explode(F.expr(f"sequence({first_block}L, last div {BLOCK_ORIGINS})")).alias("block"),
    )
    mine = F.col("is_origin") & (F.floor(F.col("step") / BLOCK_ORIGINS) == F.col("block"))
    forecast = estimator.backtest_series_frame

    def fit_block(pdf):
        return forecast(pdf, keys, orders, HORIZON_WEEKS)

    schema = StructType(
        [StructField(k, StringType()) for k in keys]
        + [StructField("origin", DateType()), StructField("week", DateType()), StructField("predicted", DoubleType())]
    )
    return blocks.withColumn("is_origin", mine).groupBy(*keys, "block").applyInPandas(fit_block, schema)


def backtest(series: DataFrame, keys: Sequence[str], config: LaunchConfig) -> DataFrame:
    """Forecast and actual managed activations per model, series, origin and week before the launch.

    ``horizon`` is 1 in the origin week. Organic counts of the forecast weeks are known to the models,
    managed ones are not. A model that cannot be fitted gives no rows.
    """
    weeks = with_origins(series, keys, config)
    found = line_forecasts(weeks, keys).withColumn("model", F.lit("ols")).unionByName(
        arimax_forecasts(weeks, keys, config).withColumn("model", F.lit("arimax"))
    )
    actual = weeks.select(*keys, "week", F.col("managed").cast("long").alias("actual"))
    horizon = (F.datediff("week", "origin") / 7 + 1).cast("int")
    return join_keys(found, actual, [*keys, "week"]).select(
        "model", *keys, "origin", "week", horizon.alias("horizon"), "actual", "predicted"
    )


def errors_by_horizon(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean absolute error and root mean squared error per model, series and horizon."""
    error = F.col("predicted") - F.col("actual")
    return forecasts.groupBy("model", *keys, "horizon").agg(
        F.count("*").alias("forecasts"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse")
    )

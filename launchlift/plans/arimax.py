"""ARIMAX counterfactual as Spark jobs over a table of series.

* ``fit_models``: one ``applyInPandas`` task per series fits the model with the
  NumPy estimator; a series is bounded by its training weeks, so no group
  grows with the data.  Failures become a ``status``, never a job failure.
* ``in_sample`` and ``forecast`` are plain Spark expressions over the stored
  model table (lag windows and higher-order array functions), so scoring
  needs no Python worker at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from launchlift.config import LaunchConfig
from launchlift.operators import arimax as estimator
from launchlift.operators.relational import join_keys
from launchlift.plans.ols import regression_metrics
from launchlift.schemas import ARIMAX_MODEL

# The estimator travels with the task by value, so Python workers need not
# import this package from their working directory.
cloudpickle.register_pickle_by_value(estimator)


def model_schema(keys: Sequence[str]) -> StructType:
    return StructType([StructField(k, StringType(), True) for k in keys] + list(ARIMAX_MODEL.fields))


def fit_models(series: DataFrame, keys: Sequence[str], config: LaunchConfig) -> DataFrame:
    """Fit one model per series on its pre-launch weeks; one model row per series.

    A series that starts after the launch has no such week; its row says so.
    """
    keys = list(keys)
    orders = {name: (p, d) for name, p, d in config.arimax_orders}
    fit, launch = estimator.fit_series_frame, config.launch

    def fit_group(pdf):
        return fit(pdf, keys, orders, launch)

    return series.select(*keys, "week", "managed", "organic").groupBy(*keys).applyInPandas(fit_group, model_schema(keys))


def save_models(models: DataFrame, path: str) -> None:
    """Write the model table, one row per series."""
    models.write.mode("overwrite").parquet(path)


def load_models(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Read a stored model table with its declared schema."""
    return spark.read.schema(model_schema(keys)).parquet(path)


def _ar_sum(phi: str, values: str, p: str) -> F.Column:
    """sum_i phi[i] * values[i] for i < p, as a JVM-side array fold."""
    return F.expr(
        f"CASE WHEN {p} = 0 THEN 0D ELSE aggregate(sequence(0, {p} - 1), 0D, "
        f"(s, i) -> s + {phi}[i] * {values}[i]) END"
    )


def in_sample(series: DataFrame, models: DataFrame, keys: Sequence[str], config: LaunchConfig) -> DataFrame:
    """One-step in-sample predictions over the training weeks of each 'ok' model."""
    keys = list(keys)
    max_p = max(p for _, p, _ in config.arimax_orders)
    ok = models.where(F.col("status") == "ok").select(*keys, "p", "d", "intercept", "beta", "phi")
    train = join_keys(series.where(F.col("week") < F.lit(config.launch)), ok, keys)
    w = Window.partitionBy(*keys).orderBy("week")
    const = F.coalesce(F.col("intercept"), F.lit(0.0))
    out = train.withColumn(
        "_u", F.col("managed") - const - F.col("beta") * F.col("organic")
    ).withColumn(
        "_w", F.when(F.col("d") == 0, F.col("_u")).otherwise(F.col("_u") - F.lag("_u", 1).over(w))
    )
    out = out.withColumns(
        {
            "_lags": F.array(*(F.lag("_w", i).over(w) for i in range(1, max_p + 1))),
            "_prev_u": F.lag("_u", 1).over(w),
            "_step": F.row_number().over(w),
        }
    )
    u_hat = _ar_sum("phi", "_lags", "p") + F.when(F.col("d") == 1, F.col("_prev_u")).otherwise(0.0)
    predicted = F.when(
        F.col("_step") > F.col("p") + F.col("d"), const + F.col("beta") * F.col("organic") + u_hat
    )
    return out.select(
        *keys,
        "week",
        F.col("managed").cast("long").alias("actual"),
        predicted.alias("predicted"),
    ).withColumn("error", F.col("actual") - F.col("predicted"))


def forecast(
    series: DataFrame, models: DataFrame, keys: Sequence[str], config: LaunchConfig
) -> DataFrame:
    """Post-launch counterfactual from stored models and actual organic activations.

    The AR recursion on the differenced errors runs as an ``aggregate`` over
    ``sequence(1, h)`` that feeds forecasts back in; post-launch managed
    values never enter it.  Differencing is undone with a running sum.
    """
    keys = list(keys)
    last_week = config.last_week
    ok = models.where(F.col("status") == "ok").withColumn(
        "_h", F.floor(F.datediff(F.lit(last_week), F.col("train_end")) / 7).cast("int")
    ).where(F.col("_h") >= 1)
    hist = F.expr(
        "CASE WHEN d = 0 THEN tail_u WHEN p = 0 THEN slice(tail_u, 1, 0) ELSE "
        "transform(sequence(1, p), i -> tail_u[i] - tail_u[i - 1]) END"
    )
    recursion = F.expr(
        "slice(aggregate(sequence(1, _h), _hist, (acc, h) -> concat(acc, array("
        "CASE WHEN p = 0 THEN 0D ELSE aggregate(sequence(1, p), 0D, "
        "(s, i) -> s + phi[i - 1] * acc[size(acc) - i]) END))), p + 1, _h)"
    )
    undiff = F.expr(
        "CASE WHEN d = 0 THEN _wf ELSE transform(_wf, (v, j) -> "
        "tail_u[size(tail_u) - 1] + aggregate(slice(_wf, 1, j + 1), 0D, (s, z) -> s + z)) END"
    )
    paths = (
        ok.withColumn("_hist", hist)
        .withColumn("_wf", recursion)
        .withColumn("_uf", undiff)
        .select(*keys, "intercept", "beta", "train_end", F.posexplode("_uf").alias("_pos", "_u"))
        .withColumn("week", F.date_add(F.col("train_end"), (F.col("_pos") + 1) * 7))
    )
    post = series.where(F.col("week").between(F.lit(config.launch), F.lit(last_week)))
    joined = join_keys(post, paths, [*keys, "week"])
    const = F.coalesce(F.col("intercept"), F.lit(0.0))
    return joined.select(
        *keys,
        "week",
        F.col("managed").cast("long").alias("actual"),
        (const + F.col("beta") * F.col("organic") + F.col("_u")).alias("predicted"),
    )


def metrics(
    fitted: DataFrame, scored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Train (in-sample) and test (forecast) error metrics per series."""
    keys = list(keys)
    train = fitted.where(F.col("predicted").isNotNull()).select(
        *keys, "week", F.lit("train").alias("split"), "actual", "predicted", "error"
    )
    test = scored.select(
        *keys,
        "week",
        F.lit("test").alias("split"),
        "actual",
        "predicted",
        (F.col("actual") - F.col("predicted")).alias("error"),
    )
    return regression_metrics(train.unionByName(test), keys)


def summary(models: DataFrame, fitted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit summary as a table: one row per series and term.

    Terms are ``intercept`` (when d = 0), ``beta``, ``phi_1..phi_p`` and
    ``sigma2`` with estimate, standard error (inverse numerical Hessian of
    the exact log-likelihood) and z value; every row also carries the
    series' log-likelihood, AIC, BIC and residual diagnostics (skewness,
    excess kurtosis and lag-1 autocorrelation of the in-sample errors).
    """
    keys = list(keys)
    ok = models.where(F.col("status") == "ok")
    names = F.expr(
        "concat(CASE WHEN d = 0 THEN array('intercept') ELSE array() END, array('beta'), "
        "CASE WHEN p = 0 THEN array() ELSE transform(sequence(1, p), i -> concat('phi_', CAST(i AS STRING))) END, "
        "array('sigma2'))"
    )
    values = F.expr(
        "concat(CASE WHEN d = 0 THEN array(intercept) ELSE array() END, array(beta), phi, array(sigma2))"
    )
    k = F.size(values)
    n_eff = F.col("n_obs") - F.col("d")
    terms = ok.select(
        *keys,
        "loglik",
        (F.lit(-2.0) * F.col("loglik") + F.lit(2.0) * k).alias("aic"),
        (F.lit(-2.0) * F.col("loglik") + F.log(n_eff.cast("double")) * k).alias("bic"),
        "n_obs",
        F.arrays_zip(names.alias("term"), values.alias("estimate"), F.col("stderr").alias("stderr")).alias(
            "_t"
        ),
    ).select(*keys, "loglik", "aic", "bic", "n_obs", F.posexplode("_t").alias("position", "_z"))
    w = Window.partitionBy(*keys).orderBy("week")
    resid = fitted.where(F.col("error").isNotNull()).withColumn("_prev", F.lag("error").over(w))
    diag = resid.groupBy(*keys).agg(
        F.skewness("error").alias("resid_skewness"),
        F.kurtosis("error").alias("resid_kurtosis"),
        F.corr("error", "_prev").alias("resid_acf1"),
    )
    out = terms.select(
        *keys,
        "position",
        F.col("_z.term").alias("term"),
        F.col("_z.estimate").alias("estimate"),
        F.col("_z.stderr").alias("stderr"),
        F.try_divide(F.col("_z.estimate"), F.col("_z.stderr")).alias("z_value"),
        "loglik",
        "aic",
        "bic",
        "n_obs",
    )
    return join_keys(out, diag, keys, "left")


def effect_bounds(scored: DataFrame, models: DataFrame, keys: Sequence[str], config: LaunchConfig) -> DataFrame:
    """95 % bounds of each forecast and of the excess summed since launch.

    ``scored`` comes from :func:`forecast`. A week's error is a sum of the innovations since training, weighed by
    the model's moving-average form; differenced models add these weights up. Errors of several weeks share
    innovations, so those of a sum are weighed by the running sum of the weights.
    """
    keys = list(keys)
    steps = F.floor(F.datediff(F.lit(config.last_week), "train_end") / 7).cast("int")
    ok = models.where(F.col("status") == "ok").withColumn("_h", steps).where("_h >= 1")
    weights = F.expr(
        "aggregate(sequence(1, _h), array(1D), (w, h) -> concat(w, array("
        "CASE WHEN p = 0 THEN 0D ELSE aggregate(sequence(1, least(p, h)), 0D, "
        "(s, i) -> s + phi[i - 1] * w[h - i]) END)))"
    )
    each = ok.select(*keys, "d", "sigma2", "train_end", F.posexplode(F.slice(weights, 1, F.col("_h"))).alias("_k", "_w"))
    so_far = Window.partitionBy(*keys).orderBy("_k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for order in range(1, max(d for _, _, d in config.arimax_orders) + 1):
        each = each.withColumn("_w", F.when(F.col("d") >= order, F.sum("_w").over(so_far)).otherwise(F.col("_w")))
    errors = (
        each.withColumn("_sum", F.sum("_w").over(so_far))
        .withColumn("error_sd", F.sqrt(F.col("sigma2") * F.sum(F.col("_w") * F.col("_w")).over(so_far)))
        .withColumn("total_sd", F.sqrt(F.col("sigma2") * F.sum(F.col("_sum") * F.col("_sum")).over(so_far)))
        .select(*keys, F.date_add("train_end", (F.col("_k") + 1) * 7).alias("week"), "error_sd", "total_sd")
    )
    weekly = Window.partitionBy(*keys).orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = join_keys(scored, errors, [*keys, "week"]).withColumn(
        "total_excess", F.sum(F.col("actual") - F.col("predicted")).over(weekly)
    )

    def bounds(value: str, sd: str, prefix: str) -> list[F.Column]:
        return [(F.col(value) + sign * 1.96 * F.col(sd)).alias(prefix + name) for name, sign in (("lower", -1), ("upper", 1))]

    return both.select(
        *keys, "week", "actual", "predicted", "error_sd", *bounds("predicted", "error_sd", ""),
        "total_excess", "total_sd", *bounds("total_excess", "total_sd", "total_"),
    )


def diagnostics(series: DataFrame, models: DataFrame, keys: Sequence[str], config: LaunchConfig) -> DataFrame:
    """Residual tests of every fitted model over its training weeks; a group is one series, bounded by the calendar."""
    keys = list(keys)
    ok = models.where(F.col("status") == "ok").select(*keys, "d", "intercept", "beta", "phi", "sigma2")
    train = join_keys(series.where(F.col("week") < F.lit(config.launch)), ok, keys)
    diagnose = estimator.diagnose_series_frame

    def test_group(pdf):
        return diagnose(pdf, keys)

    schema = ", ".join([f"`{k}` string" for k in keys] + [f"{t} {'long' if t == 'n' else 'double'}" for t in estimator.TESTS])
    return train.groupBy(*keys).applyInPandas(test_group, schema)

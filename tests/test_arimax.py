"""The ARIMAX estimator and its Spark scoring against independent computations."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from launchlift.config import LaunchConfig
from launchlift.operators import arimax as est
from launchlift.plans import arimax

CFG = LaunchConfig()


def simulate(n, phi, beta, c, d, seed):
    rng = np.random.default_rng(seed)
    x = rng.poisson(40, n).astype(float)
    e = rng.normal(0, 1.5, n)
    w = np.zeros(n)
    for t in range(n):
        w[t] = e[t] + sum(phi[i] * w[t - 1 - i] for i in range(len(phi)) if t - 1 - i >= 0)
    u = np.cumsum(w) if d else w
    return c + beta * x + u, x


def dense_loglik(b, phi, sigma2, w, x):
    """Gaussian log-density with the full n x n AR covariance matrix."""
    n = len(w)
    gamma = est.ar_autocovariance(np.asarray(phi), n)
    cov = sigma2 * np.array([[gamma[abs(i - j)] for j in range(n)] for i in range(n)])
    e = w - x @ b
    sign, logdet = np.linalg.slogdet(cov)
    return -0.5 * (n * math.log(2 * math.pi) + logdet + e @ np.linalg.solve(cov, e))


def test_exact_likelihood_equals_dense_covariance_density():
    y, x = simulate(60, [0.5, 0.25], 0.7, 3.0, 0, seed=1)
    design = np.column_stack([np.ones_like(x), x])
    b = np.array([3.0, 0.7])
    for phi in ([0.5, 0.25], [-0.3, 0.1], [0.2, -0.4]):
        got = est.full_loglik(b, np.asarray(phi), 2.0, y, design)
        assert got == pytest.approx(dense_loglik(b, phi, 2.0, y, design), rel=1e-10)


@pytest.mark.parametrize("p, d, phi", [(2, 0, [0.5, 0.25]), (4, 1, [0.3, -0.2, 0.1, 0.05])])
def test_fit_recovers_parameters_and_is_a_maximum(p, d, phi):
    y, x = simulate(1500, phi, 0.6, 5.0 if d == 0 else 0.0, d, seed=7)
    fit = est.fit_arimax(y, x, p, d)
    assert fit.status == "ok"
    assert fit.beta == pytest.approx(0.6, abs=0.05)
    assert np.allclose(fit.phi, phi, atol=0.08)
    assert (fit.intercept is None) == (d == 1)
    w, xd = (np.diff(y), np.diff(x)[:, None]) if d else (y, np.column_stack([np.ones_like(x), x]))
    best = est.concentrated_fit(np.asarray(fit.phi), w, xd)[2]
    assert best == pytest.approx(fit.loglik)
    for i in range(p):
        for step in (-0.01, 0.01):
            moved = np.asarray(fit.phi).copy()
            moved[i] += step
            assert est.concentrated_fit(moved, w, xd)[2] <= best + 1e-9
    assert len(fit.tail_u) == p + d


def test_order_zero_is_least_squares():
    y, x = simulate(200, [], 0.8, 2.0, 0, seed=3)
    fit = est.fit_arimax(y, x, 0, 0)
    b, *_ = np.linalg.lstsq(np.column_stack([np.ones_like(x), x]), y, rcond=None)
    assert (fit.intercept, fit.beta) == pytest.approx((b[0], b[1]))


def test_short_and_constant_series_get_a_status():
    assert est.fit_arimax(np.arange(5.0), np.arange(5.0), 4, 1).status == "too_short"
    assert est.fit_arimax(np.zeros(50), np.arange(50.0), 2, 0).status == "zero_variance"
    assert est.fit_arimax(np.arange(50.0), np.ones(50), 2, 0).status == "singular"


def test_pacf_round_trip():
    phi = np.array([0.3, -0.2, 0.1, 0.05])
    assert np.allclose(est.pacf_to_ar(est.ar_to_pacf(phi)), phi)


def _series(spark, rows):
    return spark.createDataFrame(rows, "activation_type string, week date, managed bigint, organic bigint")


def _models(spark, rows):
    return spark.createDataFrame(rows, arimax.model_schema(["activation_type"]))


def test_spark_forecast_matches_the_recursion(spark):
    train_end = CFG.launch - dt.timedelta(days=7)
    weeks = [CFG.launch + dt.timedelta(days=7 * i) for i in range(3)]
    models = _models(
        spark,
        [
            ("PP", 2, 0, 0.0, 0.0, [0.5, 0.25], None, 1.0, 0.0, 10, train_end, [4.0, 8.0], "ok"),
            ("NP", 2, 1, None, 2.0, [0.4, 0.2], None, 1.0, 0.0, 10, train_end, [1.0, 3.0, 2.0], "ok"),
            ("XX", 2, 1, None, None, None, None, None, None, 3, train_end, None, "too_short"),
        ],
    )
    series = _series(
        spark,
        [(t, w, 7, o) for t in ("PP", "NP", "XX") for w, o in zip(weeks, (1, 2, 3))],
    )
    got = {(r.activation_type, r.week): r.predicted for r in arimax.forecast(series, models, ["activation_type"], CFG).collect()}
    assert [got[("PP", w)] for w in weeks] == pytest.approx([5.0, 4.5, 3.5])
    u = est.forecast_residuals([0.4, 0.2], 1, [1.0, 3.0, 2.0], 3)
    assert [got[("NP", w)] for w in weeks] == pytest.approx([2.0 * o + v for o, v in zip((1, 2, 3), u)])
    assert not any(k[0] == "XX" for k in got)


def test_fit_store_reload_and_in_sample(spark, scratch):
    rng_y, rng_x = simulate(80, [0.5, 0.2], 0.5, 1.0, 0, seed=11)
    start = CFG.launch - dt.timedelta(days=7 * 80)
    rows = [("PP", start + dt.timedelta(days=7 * i), int(round(max(v, 0))), int(xv)) for i, (v, xv) in enumerate(zip(rng_y, rng_x))]
    rows += [("NP", start + dt.timedelta(days=7 * i), i % 3, i % 5) for i in range(3)]
    series = _series(spark, rows)
    models = arimax.fit_models(series, ["activation_type"], CFG)
    path = f"{scratch}/models-test"
    arimax.save_models(models, path)
    stored = arimax.load_models(spark, path, ["activation_type"])
    status = {r.activation_type: r.status for r in stored.collect()}
    assert status == {"PP": "ok", "NP": "too_short"}
    first = arimax.in_sample(series, stored, ["activation_type"], CFG).orderBy("week").collect()
    again = arimax.in_sample(series, arimax.load_models(spark, path, ["activation_type"]), ["activation_type"], CFG)
    assert [tuple(r) for r in first] == [tuple(r) for r in again.orderBy("week").collect()]
    model = [r for r in stored.collect() if r.activation_type == "PP"][0]
    y = np.array([r[2] for r in rows if r[0] == "PP"], dtype=float)
    x = np.array([r[3] for r in rows if r[0] == "PP"], dtype=float)
    u = y - model.intercept - model.beta * x
    expect = model.intercept + model.beta * x[5] + model.phi[0] * u[4] + model.phi[1] * u[3]
    assert first[0].predicted is None and first[1].predicted is None
    assert first[5].predicted == pytest.approx(expect)

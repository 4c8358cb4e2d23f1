"""Forecast bounds, residual tests, backtests, returning riders and seasons, against closed forms and plain Python."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from launchlift.config import DEFAULT, LaunchConfig
from launchlift.functions.dates import iso_text
from launchlift.operators import arimax as estimator
from launchlift.operators.relational import join_windows
from launchlift.operators.series import add_lags
from launchlift.plans import arimax, backtest, facts, trends
from launchlift.schemas import SOURCES

KEYS = ("activation_type",)
MONDAY = DEFAULT.launch


def week(i: int) -> dt.date:
    return MONDAY + dt.timedelta(7 * i)


def test_bounds_cover_simulated_series(spark):
    """400 invented series that follow their model: bounds of weeks and of sums hold about 95 % of them."""
    dice, steps = np.random.default_rng(7), 12
    config = LaunchConfig(report_end=week(steps - 1))
    series, models = [], []
    for i in range(400):
        p, d = (1, 0) if i % 2 else (2, 1)
        phi = [0.7] if p == 1 else [0.5, -0.3]
        w = np.zeros(80)
        for t in range(2, 80):
            w[t] = sum(phi[k] * w[t - 1 - k] for k in range(p)) + dice.normal(scale=300)
        u = np.cumsum(w) if d else w
        y = np.round(5000 + u).astype(int)
        tail = [float(v) for v in y[80 - steps - p - d : 80 - steps] - (0 if d else 5000)]
        models.append((str(i), p, d, None if d else 5000.0, 0.0, phi, 90000.0, week(-1), tail, "ok"))
        series += [(str(i), week(h), int(y[80 - steps + h]), 0) for h in range(steps)]
    table = spark.createDataFrame(series, "activation_type string, week date, managed long, organic long")
    names = "activation_type string, p int, d int, intercept double, beta double, phi array<double>, sigma2 double, train_end date, tail_u array<double>, status string"
    stored = spark.createDataFrame(models, names)
    rows = arimax.effect_bounds(arimax.forecast(table, stored, KEYS, config), stored, KEYS, config).collect()
    assert len(rows) == 400 * steps
    last = [r for r in rows if r.week == week(steps - 1)]
    assert 0.92 < np.mean([r.lower <= r.actual <= r.upper for r in last]) < 0.98
    assert 0.92 < np.mean([r.total_lower <= 0 <= r.total_upper for r in last]) < 0.98
    by_week = {r.week: r.error_sd for r in rows if r.activation_type == "1"}
    want = [300 * np.sqrt((1 - 0.49**h) / (1 - 0.49)) for h in range(1, steps + 1)]
    assert [by_week[week(h)] for h in range(steps)] == pytest.approx(want)


def test_tails_match_published_tables():
    for f, h in ((161.45, 1), (19.0, 2), (2.978, 10), (1.841, 30), (1.534, 60)):
        assert estimator.tail_of_f(f, h) == pytest.approx(0.05, abs=2e-4)
        assert estimator.tail_of_f(1 / f, h) == pytest.approx(0.95, abs=2e-4)


def test_residuals_equal_those_of_the_whole_covariance():
    dice, phi, n = np.random.default_rng(1), np.array([0.5, 0.2, -0.1]), 40
    y, x = dice.normal(size=n).cumsum(), dice.normal(size=n)
    found = estimator.standard_residuals(y, x, None, 0.4, phi, 2.0, 1)
    gamma = 2.0 * estimator.ar_autocovariance(phi, n - 1)
    cover = gamma[np.abs(np.subtract.outer(np.arange(n - 1), np.arange(n - 1)))]
    assert found == pytest.approx(np.linalg.solve(np.linalg.cholesky(cover), np.diff(y - 0.4 * x)))


def test_residual_tests_by_hand():
    # Around their mean 0: products of neighbours sum to -3 and squares to 4, so r = -3/4.
    found = estimator.residual_tests(np.array([1.0, -1.0, 1.0, -1.0]))
    assert found["ljung_box"] == pytest.approx(4 * 6 * 0.75**2 / 3)
    assert found["jarque_bera"] == pytest.approx(4 / 6 * (1 - 3) ** 2 / 4)
    assert (found["variance_ratio"], found["variance_ratio_p"]) == pytest.approx((1, 1))
    assert estimator.residual_tests(np.ones(5)).keys() == {"n", "variance_ratio", "variance_ratio_p"}
    assert estimator.residual_tests(np.zeros(0)) == {"n": 0}


def test_backtest_equals_separate_fits_and_ignores_later_counts(spark):
    dice, n = np.random.default_rng(3), 70
    organic = dice.poisson(40, n)
    managed = organic // 2 + dice.poisson(20, n)
    rows = [("PP", week(i - n), int(managed[i]), int(organic[i])) for i in range(n)]
    rows += [("NP", week(i - n), 7, int(organic[i])) for i in range(n)]  # constant, so only the line fits
    rows += [("PP", MONDAY, 10**6, 1), ("NP", MONDAY, 10**6, 1)]
    schema = "activation_type string, week date, managed long, organic long"
    table = spark.createDataFrame(rows, schema)
    key = lambda r: (r.model, r.activation_type, r.origin, r.week)
    found = {key(r): r for r in backtest.backtest(table, KEYS, DEFAULT).collect()}
    assert len(found) == 3 * 18 * 19 // 2 and {k[:2] for k in found} == {("ols", "PP"), ("ols", "NP"), ("arimax", "PP")}
    for at in (52, 60, 69):
        fit = estimator.fit_arimax(managed[:at], organic[:at], 2, 0)
        u = estimator.forecast_residuals(fit.phi, 0, fit.tail_u, n - at)
        slope, intercept = np.polyfit(organic[:at], managed[:at], 1)
        for h in range(n - at):
            place = week(at - n), week(at - n + h)
            row = found["arimax", "PP", *place]
            assert row.predicted == pytest.approx(fit.intercept + fit.beta * organic[at + h] + u[h], rel=1e-3)
            assert found["ols", "PP", *place].predicted == pytest.approx(intercept + slope * organic[at + h])
            assert (row.horizon, row.actual) == (h + 1, managed[at + h])
    later = table.withColumn("managed", F.when(F.col("week") >= week(-5), 0).otherwise(F.col("managed")))
    for r in backtest.backtest(later, KEYS, DEFAULT).where(F.col("origin") <= week(-5)).collect():
        assert r.predicted == pytest.approx(found[key(r)].predicted)


def test_rolling_riders_equal_counting_each_window(spark):
    dice, first, last = random.Random(2), dt.date(2025, 1, 6), dt.date(2025, 12, 29)
    rows = [
        (dice.choice(["north", "South ", None]), first + dt.timedelta(7 * dice.choice([0, 1, 2, 10, 30, 45, 51])), dice.randint(1, 40))
        for _ in range(400)
    ]
    weekly = spark.createDataFrame(sorted(set(rows), key=str), "region string, week date, entity_id long")
    start = dt.date(2025, 3, 3)
    found = {tuple(r[:3]): tuple(r[3:]) for r in trends.rolling_riders(weekly, start, last).collect()}
    groups = defaultdict(list)
    for region, day, rider in rows:
        groups[False, region].append((day, rider))
        groups[True, None].append((day, rider))
    want = {}
    for group, rides in groups.items():
        for i in range((last - start).days // 7 + 1):
            end = start + dt.timedelta(7 * i)
            want[*group, end] = tuple(
                len({r for day, r in rides if end - dt.timedelta(7 * (span - 1)) <= day <= end}) for span in trends.SPANS
            )
    assert found == want


def test_a_planted_season_is_found(spark):
    first = dt.date(2023, 1, 2)
    days = [first + dt.timedelta(7 * i) for i in range(157)]
    season = lambda day: 1 + 0.4 * np.sin(2 * np.pi * day.isocalendar().week / 52)
    rows = [(d, int(round(100_000 * season(d) * (2 if d >= MONDAY else 1)))) for d in days]
    found = trends.seasonally_adjusted(spark.createDataFrame(rows, "week date, volume long"), dt.date(2023, 7, 3)).collect()
    assert len(found) == 157
    for r in found:
        assert r.season == pytest.approx(season(r.week), rel=0.01)
        assert r.level * r.season * r.rest == pytest.approx(r.volume)
        if r.week <= MONDAY - dt.timedelta(70) or r.week >= MONDAY + dt.timedelta(70):
            assert r.level == pytest.approx(200_000 if r.week >= MONDAY else 100_000, rel=0.02)


def test_lags_take_the_first_later_value_at_the_start(spark):
    rows = [("a", week(i), 10 * i) for i in range(4)] + [("b", week(0), 5)]
    lagged = add_lags(spark.createDataFrame(rows, "s string, week date, n long"), "n", (1, 2), ["s"]).orderBy("s", "week")
    assert [(r.n_lag1, r.n_lag2) for r in lagged.collect()] == [(0, 0), (0, 0), (10, 0), (20, 10), (None, None)]


def test_first_ride_of_a_profile_breaks_ties_by_ride_and_organisation(spark):
    at = dt.datetime(2025, 3, 1, 12)
    rides = [(2, 1, 9, at), (1, 1, None, at), (1, 1, 8, at), (1, 1, 7, at), (3, 1, 6, None), (4, 2, 5, at - dt.timedelta(1)), (5, 1, 4, None)]
    enterprise = spark.createDataFrame([(a, e, o, t, "finished", "2025-03-01") for a, e, o, t in rides], SOURCES["enterprise"])
    tags = spark.createDataFrame([(a, 100, "x", "2025-03-01") for a in (1, 2, 3, 4)] + [(5, 200, "x", "2025-03-01")], SOURCES["tags"])
    members = spark.createDataFrame([(1,)], "entity_id long")  # ride 4 is of no member
    orgs = spark.createDataFrame([(7, "Eligible")], SOURCES["orgs"])
    first = facts.profile_first_activation(facts.profile_first_rides(tags, enterprise, members, "2021-05-01"), orgs)
    assert {tuple(r) for r in first.collect()} == {(100, at, 7, "Eligible"), (200, None, None, None)}


def test_rows_meet_every_window_that_holds_them(spark):
    dice = random.Random(9)
    day = lambda: week(0) + dt.timedelta(dice.randint(-300, 300))
    rows = [(i, day()) for i in range(300)] + [(300, None)]
    windows = [(i, *sorted((day(), day()))) for i in range(30)] + [(30, week(1), week(0)), (31, None, week(0)), (32, week(0), week(0))]
    found = join_windows(
        spark.createDataFrame(rows, "id int, day date"), "day",
        spark.createDataFrame(windows, "name int, first date, last date"), "first", "last",
    )
    assert "NestedLoop" not in found._jdf.queryExecution().executedPlan().toString()
    want = {(i, n) for i, d in rows for n, a, b in windows if d and a and a <= d <= b}
    pairs = [(r.id, r.name) for r in found.collect()]
    assert set(pairs) == want and len(pairs) == len(want)


def test_days_as_text(spark):
    rows = spark.createDataFrame([(dt.datetime(2025, 8, 4, 23, 59),), (None,)], "at timestamp_ntz")
    assert [r[0] for r in rows.select(iso_text("at")).collect()] == ["2025-08-04", None]

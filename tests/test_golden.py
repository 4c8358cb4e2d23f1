"""Report weeks whose inputs and results are known: lifts, forecasts and volumes."""

from __future__ import annotations

import datetime as dt

import pytest

from launchlift.plans import report

D = dt.date
# week, existing lift, converted lift, PP actual, PP predicted, NP actual, NP predicted,
# existing, converted and new volume
INPUTS = [
    (D(2025, 8, 4), 0.0227, 1.833, 1184, 1193, 134, 133, 72279, 2511, 173),
    (D(2025, 8, 11), 0.0227, 1.833, 1155, 1174, 119, 143, 71144, 3115, 356),
    (D(2025, 8, 18), 0.0227, 1.833, 1199, 1137, 130, 142, 70997, 3784, 480),
    (D(2025, 9, 15), 0.0227, 1.833, 1645, 1462, 171, 161, 82999, 7756, 936),
    (D(2025, 12, 29), 0.0, 0.0281, 214, 275, 34, 89, 42009, 7761, 978),
]
# existing_inc, converted_cf, converted_addl, converted_inc_cf, converted_inc_addl,
# new_cf, new_addl, new_inc_cf, new_inc_addl, total_inc, total_observed
EXPECTED = {
    D(2025, 8, 4): (1604, 2511, 0, 56, 0, 172, 1, 4, 1, 1665, 74963),
    D(2025, 8, 11): (1579, 3115, 0, 69, 0, 356, 0, 8, 0, 1656, 74615),
    D(2025, 8, 18): (1576, 3588, 196, 80, 127, 480, 0, 11, 0, 1794, 75261),
    D(2025, 9, 15): (1842, 6893, 863, 153, 558, 881, 55, 20, 55, 2628, 91691),
    D(2025, 12, 29): (0, 7761, 0, 0, 0, 978, 0, 0, 0, 0, 50748),
}
COLUMNS = [
    "existing_inc",
    "converted_cf",
    "converted_addl",
    "converted_inc_cf",
    "converted_inc_addl",
    "new_cf",
    "new_addl",
    "new_inc_cf",
    "new_inc_addl",
    "total_inc",
    "total_observed",
]


def _frames(spark, rows):
    vols, cf, lift = [], [], []
    for i, (week, le, lc, ppa, ppp, npa, npp, ve, vc, vn) in enumerate(rows):
        for cohort, v in (("existing", ve), ("converted", vc), ("new", vn)):
            vols.append((week.isocalendar()[1], week.isocalendar()[0], week, i, cohort, v, v))
        cf += [("PP", week, ppa, float(ppp)), ("NP", week, npa, float(npp))]
        lift.append((week, le, lc))
    volumes = spark.createDataFrame(
        vols,
        "week_num int, year_num int, week date, weeks_since_launch bigint, cohort string, "
        "volume bigint, cum_volume bigint",
    )
    counterfactual = spark.createDataFrame(
        cf, "activation_type string, week date, actual bigint, predicted double"
    )
    lifts = spark.createDataFrame(lift, "week date, existing_lift double, converted_lift double")
    return volumes, counterfactual, lifts


def _report(spark, rows):
    volumes, counterfactual, lifts = _frames(spark, rows)
    shares = report.excess_share(counterfactual)
    frame = report.weekly_frame(volumes, shares, lifts, [])
    return report.totals_and_progress(report.attribute(frame), 713894)


def test_golden_weeks(spark):
    got = {r.week: tuple(r[c] for c in COLUMNS) for r in _report(spark, INPUTS).collect()}
    assert got == EXPECTED


def test_running_totals_of_the_first_weeks(spark):
    rows = {r.week: r for r in _report(spark, INPUTS[:3]).collect()}
    third = rows[D(2025, 8, 18)]
    assert (third.cum_inc, third.cum_observed, third.cum_baseline) == (5115, 224839, 219724)
    assert third.progress == pytest.approx(5115 / 713894)


def test_zero_lifts_and_shares_give_no_increment(spark):
    rows = [(D(2025, 8, 4), 0.0, 0.0, 10, 10.0, 5, 5.0, 100, 20, 7)]
    row = _report(spark, rows).first()
    assert row.total_inc == 0 and row.cum_baseline == row.cum_observed == 127
    assert row.converted_cf + row.converted_addl == 20

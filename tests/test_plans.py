"""Plan shape: pushed-down day bounds, no nested loops, no Python outside the fit."""

from __future__ import annotations

from launchlift import jobs
from launchlift.study import Study
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    """The formatted physical plan, which lists all pushed filters."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_day_bound_is_pushed_into_the_scan(spark):
    plan = _formatted(jobs.qualifying_activities(spark, data_dir("sf0.001")))
    pushed = next(line for line in plan.splitlines() if line.startswith("PushedFilters"))
    for part in ("GreaterThanOrEqual(ds,2025-01-01)", "EqualTo(status,finished)", "IsNotNull(payment)"):
        assert part in pushed


def test_fact_build_has_no_nested_loop_or_python(spark):
    study = Study.load(spark, data_dir("sf0.001"), stage=False)
    for df in (study.activity_facts, study.report(study.ols_counterfactual()), study.report_by_region()):
        plan = _plan(df)
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan


def test_only_the_model_fit_runs_python(spark):
    study = Study.load(spark, data_dir("sf0.001"), stage=False)
    from launchlift.plans import arimax

    fit = arimax.fit_models(study.series, ["activation_type"], study.config)
    assert "FlatMapGroupsInPandas" in _plan(fit)
    scored = arimax.forecast(study.series, fit, ["activation_type"], study.config)
    assert "FlatMapGroupsInPandas" in _plan(scored)
    stored = spark.createDataFrame([], arimax.model_schema(["activation_type"]))
    plan = _plan(arimax.forecast(study.series, stored, ["activation_type"], study.config))
    assert "Python" not in plan


def test_staging_gives_the_same_rows(spark):
    root = data_dir("sf0.001")
    lazy = Study.load(spark, root, stage=False).report(
        Study.load(spark, root, stage=False).ols_counterfactual()
    )
    staged_study = Study.load(spark, root, stage=True)
    staged = staged_study.report(staged_study.ols_counterfactual())
    assert sorted(map(tuple, lazy.collect())) == sorted(map(tuple, staged.collect()))


def test_day_bound_prunes_partitions_of_a_day_partitioned_table(spark, scratch):
    import os

    from launchlift.plans import facts
    from launchlift.sources.tables import read_source

    root = os.path.join(scratch, "by-day")
    read_source(spark, data_dir("sf0.001"), "activities").write.partitionBy("ds").parquet(
        os.path.join(root, "activities.parquet")
    )
    plan = _plan(facts.qualifying_activities(read_source(spark, root, "activities"), "2025-01-01"))
    assert "PartitionFilters: [isnotnull(ds" in plan and "(ds#" in plan and ">= 2025-01-01)" in plan

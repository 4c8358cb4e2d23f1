"""Runnable jobs: each takes a ``SparkSession`` and the folder of source tables.

A job reads the sources with declared schemas, builds its plan through
``Study`` and returns the lazy result.  Jobs that publish something take an
optional output location and write there as well; without one they only
return the DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchlift.config import DEFAULT, LaunchConfig
from launchlift.functions.dates import iso_week, iso_year
from launchlift.plans import (
    activations,
    arimax,
    backtest,
    checks,
    facts,
    lift_estimates,
    lifts,
    ols,
    outcomes,
    repairs,
    report,
    restatements,
    trends,
    volumes,
)
from launchlift.schemas import DAY_PARTITIONED, SOURCES
from launchlift.sources.sinks import (
    partition_key,
    replace_bucketed_table,
    replace_table,
    run_folder,
    write_csv,
    write_partitioned,
)
from launchlift.sources.tables import Sources, read_stored
from launchlift.study import RideStudy, Study
from launchlift.operators.series import add_lags, series_position
from launchlift.streaming import rides as streams

ACTIVATION_KEYS = ("activation_type",)
MODEL_COLUMNS = (
    "p",
    "d",
    "intercept",
    "beta",
    "phi",
    "sigma2",
    "loglik",
    "n_obs",
    "train_end",
    "tail_u",
    "status",
)
REGION_KEYS = ("region", "activation_type")


def _study(
    spark: SparkSession, root: str, config: LaunchConfig = DEFAULT, rides: str | None = None, lift_table: str | None = None
) -> Study:
    """The study of the tables in ``root``.

    With ``rides``, the path of a labelled ride table, it reads that instead of the raw rides, and with
    ``lift_table`` the lifts stored there instead of those entered by hand.
    """
    sources = Sources(spark, root)
    if lift_table is not None:
        sources = sources.with_tables(lifts=spark.read.schema(SOURCES["lifts"]).parquet(lift_table))
    if rides is not None:
        return RideStudy(sources, spark.read.parquet(rides), config)
    return Study(sources, config)


def _run_output(spark: SparkSession, out: str | None, label: str) -> str | None:
    """Where a job writes: ``out``, else a new folder below the session's checkpoint folder, if it has one."""
    if out is not None:
        return out
    try:
        return run_folder(spark, label)
    except RuntimeError:
        return None


def _written(df: DataFrame, out: str | None, label: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Writes a job's table once and returns what was written."""
    path = _run_output(df.sparkSession, out, label)
    if path is None:
        return df
    write_partitioned(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


# Fact build -----------------------------------------------------------------


def qualifying_activities(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Finished, non-concierge, paid rides since the activity start day, program or personal."""
    return _study(spark, root, config).qualifying


def program_members(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Riders with a qualifying program ride that the enterprise system recorded."""
    return _study(spark, root, config).members


def member_activity(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Recorded program rides and personal rides of program members."""
    return _study(spark, root, config).member_rides


def activity_financials(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Exact per-ride sums of bookings, net revenue and margin."""
    return _study(spark, root, config).financials


def collapsed_tags(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """One program tag per ride: least profile and least raw type."""
    return _study(spark, root, config).collapsed_tags


def profile_usage_counts(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Program rides per member, profile and raw program type."""
    return facts.profile_usage_counts(_study(spark, root, config).tagged_program_rides)


def most_used_profile(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Each member's most-used program profile."""
    return facts.most_used_profile(profile_usage_counts(spark, root, config))


def profile_event_bounds(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """First and last created-or-updated event time of each profile."""
    return _study(spark, root, config).event_bounds


def profile_first_activation(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Each profile's first finished enterprise ride, its organisation and eligibility."""
    return _study(spark, root, config).profile_activation


def entity_first_activation(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Each member's first qualifying program ride over the long history."""
    return _study(spark, root, config).entity_activation


def ride_program_class(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Each member program ride with its own profile and cleaned program class."""
    return _study(spark, root, config).ride_classes


def entity_cohorts(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Main profile, class, signup, first activation, cohort and sub-cohort per member."""
    return _study(spark, root, config).cohorts


def activity_profile_times(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Own and main profile creation and activation times per labelled ride."""
    return _study(spark, root, config).activity_profile_times


def build_activity_facts(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    table: str | None = None,
    buckets: int = 200,
    config: LaunchConfig = DEFAULT,
) -> DataFrame:
    """The labelled ride table; with ``out``, written there partitioned by day.

    With ``table`` it replaces that catalog table, bucketed by ride, so that joins with other tables of
    rides need no shuffle of it.
    """
    rides = _study(spark, root, config).activity_facts
    if table is not None:
        replace_bucketed_table(rides, table, "activity_id", buckets)
        rides = spark.table(table)
    if out is not None:
        write_partitioned(rides, out, ["ds"])
        return spark.read.schema(rides.schema).parquet(out).select(*rides.columns)
    return rides


def excluded_program_activities(spark: SparkSession, root: str, out: str | None = None, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Quarantine of program rides the labelled table drops, with the first reason."""
    s = _study(spark, root, config)
    src = s.sources
    dropped = checks.excluded_program_activities(
        src.activities, src.enterprise, src.users, s.config.activity_since
    )
    return _written(dropped, out, "excluded-rides", ("reason",))


def facts_date_coverage(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Earliest and latest ride day and ride count of the labelled table."""
    s = _study(spark, root, config)
    rides = s.member_rides.join(s.sources.users.select("entity_id"), "entity_id", "left_semi")
    return checks.facts_date_coverage(rides)


def cohort_member_counts(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Members per launch cohort and sub-cohort."""
    return checks.cohort_member_counts(_study(spark, root, config).cohorts)


# Activations -----------------------------------------------------------------


def latest_activation_per_entity(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Each member's most recently activated profile, with NP/PP and week."""
    return _study(spark, root, config).latest


def weekly_activations(spark: SparkSession, root: str, out: str | None = None, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Members per activation week, program class and activation type."""
    return _written(_study(spark, root, config).weekly_activations, out, "weekly-activations")


def drop_incomplete_activations(
    spark: SparkSession, root: str, profile_out: str | None = None, config: LaunchConfig = DEFAULT
) -> DataFrame:
    """Weekly activations without the rows that lack a value.

    How many rows and values there are per column, before and after, is written to ``profile_out``.
    """
    weekly = _written(_study(spark, root, config).weekly_activations, None, "weekly-activations")
    complete = weekly.dropna()
    before, after = (
        checks.column_profile(rows).select(F.lit(stage).alias("stage"), "*")
        for stage, rows in (("before", weekly), ("after", complete))
    )
    _written(before.unionByName(after), profile_out, "activation-completeness")
    return complete


def weekly_activations_by_org(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Weekly activations per organisation of the activated profile, with its reward eligibility."""
    s = _study(spark, root, config)
    profiles = s.profile_activation.select("profile_id", "org_id", "eligibility")
    weekly = activations.weekly_activations(s.latest.join(profiles, "profile_id", "left"), ["org_id", "eligibility"])
    return weekly.select("week", "org_id", "eligibility", "program_class", "activation_type", "activations")


def weekly_activations_first(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Weekly activations counting each member at its earliest profile activation."""
    return activations.weekly_activations(_study(spark, root, config).latest_activation("first"))


def weekly_activations_by_region(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Weekly activations kept apart for every region a member rides in."""
    return _study(spark, root, config).weekly_activations_by_region


def activation_series(spark: SparkSession, root: str, verify: bool = True, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Wide weekly managed and organic activations per activation type.

    With ``verify`` the series' control totals are first checked against the
    long weekly counts, and a mismatch fails the job.
    """
    s = _study(spark, root, config)
    if verify:
        activations.assert_reconciled(
            activations.control_totals(s.series, s.weekly_activations, s.config.last_week)
        )
    return s.series


def activation_series_by_region(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Wide weekly activation series per region and activation type."""
    return _study(spark, root, config).series_by_region


def activation_control_totals(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Totals reconciling the wide series with the long weekly counts."""
    s = _study(spark, root, config)
    return activations.control_totals(s.series, s.weekly_activations, s.config.last_week)


def activation_lags(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Organic activations one and two weeks earlier, first weeks back-filled."""
    lagged = add_lags(_study(spark, root, config).series, "organic", (1, 2), ACTIVATION_KEYS)
    return lagged.select("activation_type", "week", "organic", "organic_lag1", "organic_lag2")


def series_positions(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Zero-based step per week and number of pre-launch weeks per series."""
    s = _study(spark, root, config)
    return series_position(s.series, ACTIVATION_KEYS, s.config.launch).select(
        "activation_type", "week", "step", "pre_launch_weeks"
    )


# Least-squares counterfactual --------------------------------------------------


def fit_ols_models(spark: SparkSession, root: str, out: str | None = None, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Per series, the least-squares line of managed on organic up to the launch week."""
    return _written(_study(spark, root, config).ols_models(), out, "ols-models")


def ols_predictions(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Least-squares predictions and errors for every series week, split at launch."""
    s = _study(spark, root, config)
    return ols.predict_ols(s.series, s.ols_models(), ACTIVATION_KEYS, s.config.launch)


def ols_metrics(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """MAE, MSE, RMSE and R^2 of the least-squares fit per series and split."""
    return ols.regression_metrics(ols_predictions(spark, root, config=config), ACTIVATION_KEYS)


def actual_vs_predicted(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Chart lines as a long table: actual and predicted per week, split and series."""
    scored = ols_predictions(spark, root, config=config)
    return scored.select(
        "activation_type",
        "week",
        "split",
        F.col("actual").cast("double").alias("actual"),
        "predicted",
    ).unpivot(
        ["activation_type", "week", "split"], ["actual", "predicted"], "line", "value"
    )


def counterfactual_ols(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Post-launch actual and least-squares counterfactual managed activations."""
    return _study(spark, root, config).ols_counterfactual()


def counterfactual_ols_by_region(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Least-squares counterfactual fitted separately per region and activation type."""
    return _study(spark, root, config).ols_counterfactual(REGION_KEYS)


def weekly_excess_share(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Excess of actual over rounded counterfactual activations, and its share."""
    return report.excess_share(_study(spark, root, config).ols_counterfactual())


# Volumes -------------------------------------------------------------------------


def _cohort_rows(df: DataFrame, cohort: str) -> DataFrame:
    return df.where(F.col("cohort") == cohort).select(
        "week_num", "year_num", "week", "weeks_since_launch", "volume", "cum_volume"
    )


def weekly_existing_volume(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Weekly and running rides of existing riders with a managed main profile."""
    return _cohort_rows(_study(spark, root, config).cohort_volumes(), "existing")


def weekly_converted_volume(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Weekly and running rides of converted managed riders activated since launch."""
    return _cohort_rows(_study(spark, root, config).cohort_volumes(), "converted")


def weekly_new_volume(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Weekly and running rides of new managed riders activated since launch."""
    return _cohort_rows(_study(spark, root, config).cohort_volumes(), "new")


def weekly_existing_volume_program_only(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Weekly and running program rides (no personal rides) of managed existing riders."""
    return _cohort_rows(_study(spark, root, config).cohort_volumes(program_only=True), "existing")


def weekly_cohort_volume_end_of_day(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Converted and new volumes with the activation bound at the end of Sunday."""
    vols = _study(spark, root, config).cohort_volumes(cutoff="end_of_day")
    return vols.where(F.col("cohort").isin("converted", "new")).select(
        "cohort", "week", "volume", "cum_volume"
    )


def weekly_subcohort_volume(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Distinct rides and riders per sub-cohort and week, in one pass."""
    s = _study(spark, root, config)
    return volumes.subcohort_weekly_volume(s.member_rides, s.cohorts, s.config)


def window_distinct_riders(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Distinct rides of new managed riders in the last complete report week."""
    s = _study(spark, root, config)
    return volumes.window_distinct_rides(s.member_rides, s.cohorts, s.config)


# Attribution and report --------------------------------------------------------------


def incrementality_report_ols(
    spark: SparkSession,
    root: str,
    csv_out: str | None = None,
    table: str | None = None,
    rides: str | None = None,
    lift_table: str | None = None,
    config: LaunchConfig = DEFAULT,
) -> DataFrame:
    """The weekly incrementality report with the least-squares counterfactual.

    With ``rides``, the path of a labelled ride table, the report reads that instead of the raw rides,
    and with ``lift_table`` the lifts stored there, such as estimated ones, instead of those entered by hand.
    """
    s = _study(spark, root, config, rides, lift_table)
    result = s.report(s.ols_counterfactual())
    return _publish(result, csv_out, table)


def incrementality_report_unrounded(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """The least-squares report without any rounding, as older versions computed it."""
    s = _study(spark, root, config)
    return s.report(s.ols_counterfactual(), rounding=False)


def incrementality_report_by_region_ols(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    table: str | None = None,
    rides: str | None = None,
    config: LaunchConfig = DEFAULT,
) -> DataFrame:
    """The least-squares report computed per region, all regions in one job.

    It is written to ``out``, and replaces the catalog table ``table`` if one is named, both partitioned by a
    folder-safe key of the region (``region_key``), so that each region can be read alone. With ``rides``,
    the path of a labelled ride table, the report reads that instead of the raw rides.
    """
    result = _study(spark, root, config, rides).report_by_region()
    keyed = _written(result.withColumn("region_key", partition_key("region")), out, "region-report", ("region_key",))
    if table is not None:
        replace_table(keyed, table, ["region_key"])
    return keyed.drop("region_key")


def _publish(result: DataFrame, csv_out: str | None, table: str | None) -> DataFrame:
    """Computes a weekly report once, writes it and returns what was written."""
    result = _written(result, None, "report")
    csv_out = _run_output(result.sparkSession, csv_out, "report-csv")
    if csv_out is not None:
        write_csv(result, csv_out, order_by=["week"])
    if table is not None:
        replace_table(result, table)
    return result


def _ols_report(spark: SparkSession, root: str, config: LaunchConfig) -> DataFrame:
    s = _study(spark, root, config)
    return s.report(s.ols_counterfactual())


def existing_attribution(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Weekly incremental rides of managed existing riders from the existing lift."""
    return _ols_report(spark, root, config).select(
        "week", "existing_volume", "existing_cum_volume", "existing_lift", "existing_inc"
    )


def converted_attribution(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Weekly counterfactual and additional rides of converted riders, and their increments."""
    return _ols_report(spark, root, config).select(
        "week",
        "converted_volume",
        "converted_cum_volume",
        "converted_lift",
        "converted_cf",
        "converted_addl",
        "converted_inc_cf",
        "converted_inc_addl",
    )


def new_attribution(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Weekly counterfactual and additional rides of new riders, and their increments."""
    return _ols_report(spark, root, config).select(
        "week",
        "new_volume",
        "new_cum_volume",
        "new_cf",
        "new_addl",
        "new_inc_cf",
        "new_inc_addl",
    )


def activation_retention(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Share of each activation week's riders who take program rides in every later week."""
    s = _study(spark, root, config)
    return outcomes.activation_retention(s.member_rides, s.activated_riders, s.config)


def incremental_value(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Weekly bookings, net revenue and margin per managed cohort, and what incremental rides account for."""
    s = _study(spark, root, config)
    rides = volumes.managed_cohort_rides(s.member_rides, s.cohorts, s.config)
    return outcomes.incremental_value(rides, s.financials, s.report(s.ols_counterfactual()), s.config)


# Lifts and history -------------------------------------------------------------------


def upsert_lifts(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    quarantine: str | None = None,
    entered: DataFrame | None = None,
    config: LaunchConfig = DEFAULT,
) -> DataFrame:
    """Resolve the lift table, with newly ``entered`` rows, to the latest valid entry per week."""
    rows = lifts.append_lifts_distinct(_study(spark, root, config).sources.lifts, entered)
    _written(lifts.validate_lifts(rows), quarantine, "rejected-lifts")
    return _written(lifts.resolve_lifts(rows), out, "lifts")


def estimate_lifts(spark: SparkSession, root: str, out: str | None = None, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Weekly lifts of managed existing and converted riders, estimated from the rides, with 95 % bounds.

    They are also written to ``out`` with the columns of the lift table, for reports to read as ``lift_table``.
    """
    s = _study(spark, root, config)
    estimates = _written(lift_estimates.weekly_lifts(s.member_rides, s.cohorts, s.config), None, "lift-estimates")
    _written(lift_estimates.lift_rows(estimates), out, "estimated-lifts")
    return estimates


def validate_lifts(spark: SparkSession, root: str, out: str | None = None, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Lift rows set aside by the upsert: bad week key, superseded or conflicting."""
    rejected = lifts.validate_lifts(_study(spark, root, config).sources.lifts)
    return _written(rejected, out, "rejected-lifts")


def append_lifts_distinct(
    spark: SparkSession,
    root: str,
    csv_out: str | None = None,
    entered: DataFrame | None = None,
    config: LaunchConfig = DEFAULT,
) -> DataFrame:
    """Older lift maintenance: newly ``entered`` rows are appended and every distinct row is kept."""
    rows = lifts.append_lifts_distinct(_study(spark, root, config).sources.lifts, entered)
    csv_out = _run_output(spark, csv_out, "all-lifts")
    if csv_out is not None:
        write_csv(rows, csv_out, order_by=["week", "entered_at"])
    return rows


def history_window_rows(study: Study) -> DataFrame:
    """Fresh weekly volumes of the three managed cohorts for the history window."""
    cfg = study.config
    fresh = study.cohort_volumes().where(
        F.col("week").between(F.lit(cfg.history_start), F.lit(cfg.history_end))
    )
    return fresh.select(
        "week",
        iso_week("week").alias("week_num"),
        iso_year("week").alias("year_num"),
        "cohort",
        "volume",
    )


def volume_restatements(
    spark: SparkSession, root: str, first_run: dt.date | None = None, last_run: dt.date | None = None, config: LaunchConfig = DEFAULT
) -> DataFrame:
    """Every week's managed rides per cohort as each later weekly run saw them, and what changed from run to run.

    Runs are dated on Mondays, by default from the first after launch to the first after the report's end. Each
    knows the rows that had arrived before its date.
    """
    first = first_run or config.launch + dt.timedelta(7)
    last = last_run or config.last_week + dt.timedelta(7)
    runs = restatements.WeeklyRuns(Sources(spark, root, before=str(last)), config, first, last)
    return runs.volumes(lambda df, name: _written(df, None, f"restatements-{name}"))


def refresh_volume_history(spark: SparkSession, root: str, out: str | None = None, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Fold the window's weekly cohort volumes into the stored history.

    The history is a table partitioned by week at ``out``. If it exists, only the window's weeks are
    overwritten and all others stay as they are stored; else it starts from the source copy.
    """
    s = _study(spark, root, config)
    fresh = history_window_rows(s)
    merged = lifts.refresh_history(
        s.sources.volume_history, fresh, s.config.history_start, s.config.history_end
    )
    path = _run_output(spark, out, "volume-history")
    if path is None:
        return merged
    stored = read_stored(spark, path, merged.schema)
    write_partitioned(merged if stored is None else fresh.select(*merged.columns), path, ["week"], dynamic=True)
    return spark.read.schema(merged.schema).parquet(path).select(*merged.columns)


# Source checks ---------------------------------------------------------------------


def source_date_coverage(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Earliest and latest ``ds`` and row count of each day-partitioned source."""
    s = _study(spark, root, config)
    return checks.source_date_coverage({n: s.sources.table(n) for n in DAY_PARTITIONED})


def repeated_source_rows(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Exact repeated rows of every source table."""
    s = _study(spark, root, config)
    return checks.repeated_source_rows({n: s.sources.table(n) for n in SOURCES})


def column_profile_activities(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Row and non-null counts per column of the ride table."""
    return checks.column_profile(_study(spark, root, config).sources.activities)


def seasonal_share(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Share of two years' qualifying program rides per ISO week of the year."""
    s = _study(spark, root, config)
    return checks.seasonal_share(s.sources.activities, s.config.season_start, s.config.season_end)


def weekly_distinct_riders_by_region(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Distinct riders and rides per week, region and ride kind."""
    return checks.weekly_riders_by_region(_study(spark, root, config).qualifying)


def approx_weekly_distinct_riders(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Approximate distinct riders per week and region (HyperLogLog++)."""
    return checks.approx_weekly_riders(_study(spark, root, config).qualifying)


# ARIMAX counterfactual --------------------------------------------------------------


def _store(spark: SparkSession, models: DataFrame, path: str | None, keys) -> DataFrame:
    """Store the model table (standard errors included) and return its model columns."""
    if path is not None:
        arimax.save_models(models, path)
        models = arimax.load_models(spark, path, keys)
    return models.select(*keys, *MODEL_COLUMNS)


def train_arimax_models(spark: SparkSession, root: str, out: str | None = None, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Fit one regression-with-AR-errors model per activation series; store the table.

    The table goes to ``out``, or to a fresh folder under the session's
    checkpoint folder; the stored table is what the job returns. The training
    weeks are scored by the models as fitted and as stored, and a difference
    fails the job.
    """
    s = _study(spark, root, config)
    fitted = arimax.fit_models(s.series, ACTIVATION_KEYS, s.config).persist()
    stored = _store(spark, fitted, _run_output(spark, out, "arimax-models"), ACTIVATION_KEYS)
    assert_same_scores(s, fitted, stored)
    fitted.unpersist()
    return stored


def assert_same_scores(study: Study, fitted: DataFrame, stored: DataFrame) -> None:
    """Raise unless both model tables score the training weeks alike."""
    scores = (arimax.in_sample(study.series, m, ACTIVATION_KEYS, study.config) for m in (fitted, stored))
    rows = [r.select(*ACTIVATION_KEYS, "week", "predicted") for r in scores]
    if not rows[0].exceptAll(rows[1]).union(rows[1].exceptAll(rows[0])).isEmpty():
        raise ValueError("stored models score their training weeks differently from the fitted ones")


def train_arimax_by_region(spark: SparkSession, root: str, out: str | None = None, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Fit the ARIMAX model for every region and activation type in one job."""
    s = _study(spark, root, config)
    models = arimax.fit_models(s.series_by_region, REGION_KEYS, s.config)
    return _store(spark, models, _run_output(spark, out, "arimax-region-models"), REGION_KEYS)


def _stored_models(study: Study, models_path: str | None, keys: tuple[str, ...] = ACTIVATION_KEYS) -> DataFrame:
    """The stored model table with standard errors; fitted and stored first if absent."""
    if models_path is None:
        series = study.series if keys == ACTIVATION_KEYS else study.series_by_region
        models = arimax.fit_models(series, keys, study.config)
        models_path = _run_output(study.spark, None, "arimax-models")
        if models_path is None:
            return models
        arimax.save_models(models, models_path)
    return arimax.load_models(study.spark, models_path, keys)


def score_counterfactual(
    spark: SparkSession, root: str, models_path: str | None = None, csv_out: str | None = None, config: LaunchConfig = DEFAULT
) -> DataFrame:
    """Post-launch counterfactual from the stored ARIMAX models.

    Reads the model table at ``models_path`` (training and storing it first
    when none is given); with ``csv_out`` writes one CSV per activation type.
    """
    s = _study(spark, root, config)
    scored = arimax.forecast(s.series, _stored_models(s, models_path), ACTIVATION_KEYS, s.config)
    csv_out = _run_output(spark, csv_out, "counterfactual")
    if csv_out is not None:
        write_csv(scored, csv_out, order_by=["week"], partition_by=["activation_type"])
    return scored


def arimax_in_sample(spark: SparkSession, root: str, models_path: str | None = None, config: LaunchConfig = DEFAULT) -> DataFrame:
    """In-sample one-step predictions of each stored ARIMAX model."""
    s = _study(spark, root, config)
    return arimax.in_sample(s.series, _stored_models(s, models_path), ACTIVATION_KEYS, s.config)


def arimax_metrics(spark: SparkSession, root: str, models_path: str | None = None, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Train and post-launch error metrics of the ARIMAX counterfactual."""
    s = _study(spark, root, config)
    models = _stored_models(s, models_path)
    fitted = arimax.in_sample(s.series, models, ACTIVATION_KEYS, s.config)
    scored = arimax.forecast(s.series, models, ACTIVATION_KEYS, s.config)
    return arimax.metrics(fitted, scored, ACTIVATION_KEYS)


def arimax_summary(spark: SparkSession, root: str, models_path: str | None = None, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Coefficients, standard errors, likelihood, AIC/BIC and residual checks per model."""
    s = _study(spark, root, config)
    models = _stored_models(s, models_path)
    fitted = arimax.in_sample(s.series, models, ACTIVATION_KEYS, s.config)
    return arimax.summary(models, fitted, ACTIVATION_KEYS)


def counterfactual_backtest(
    spark: SparkSession, root: str, out: str | None = None, errors_out: str | None = None, config: LaunchConfig = DEFAULT
) -> DataFrame:
    """Both models' forecasts of pre-launch weeks from every earlier starting week; also writes their errors."""
    found = backtest.backtest(_study(spark, root, config).series, ACTIVATION_KEYS, config)
    found = _written(found, out, "backtest")
    _written(backtest.errors_by_horizon(found, ACTIVATION_KEYS), errors_out, "backtest-errors")
    return found


def incrementality_report(
    spark: SparkSession,
    root: str,
    models_path: str | None = None,
    csv_out: str | None = None,
    table: str | None = None,
    rides: str | None = None,
    lift_table: str | None = None,
    config: LaunchConfig = DEFAULT,
) -> DataFrame:
    """The weekly incrementality report with the ARIMAX counterfactual.

    With ``rides``, the path of a labelled ride table, the report reads that instead of the raw rides,
    and with ``lift_table`` the lifts stored there, such as estimated ones, instead of those entered by hand.
    """
    s = _study(spark, root, config, rides, lift_table)
    counterfactual = arimax.forecast(
        s.series, _stored_models(s, models_path), ACTIVATION_KEYS, s.config
    )
    result = s.report(counterfactual)
    return _publish(result, csv_out, table)


def launch_effect_bounds(spark: SparkSession, root: str, models_path: str | None = None, config: LaunchConfig = DEFAULT) -> DataFrame:
    """95 % bounds of each week's forecast activations and of the excess activations summed since launch."""
    s = _study(spark, root, config)
    models = _stored_models(s, models_path)
    scored = arimax.forecast(s.series, models, ACTIVATION_KEYS, s.config)
    return arimax.effect_bounds(scored, models, ACTIVATION_KEYS, s.config)


def model_diagnostics(
    spark: SparkSession,
    root: str,
    models_path: str | None = None,
    region_models_path: str | None = None,
    config: LaunchConfig = DEFAULT,
) -> DataFrame:
    """Residual tests of every overall and regional model: autocorrelation, normality and steady variance."""
    s = _study(spark, root, config)
    overall = arimax.diagnostics(s.series, _stored_models(s, models_path), ACTIVATION_KEYS, s.config)
    models = _stored_models(s, region_models_path, REGION_KEYS)
    regional = arimax.diagnostics(s.series_by_region, models, REGION_KEYS, s.config)
    overall = overall.select(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("region"), "*")
    return overall.unionByName(regional.withColumn("scope", F.lit("region")))


def label_repair_impact(spark: SparkSession, root: str, spellings_out: str | None = None, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Weekly managed rides per cohort as reported, and with labels repaired that differ in case or outer white space.

    The repaired spellings are written to ``spellings_out`` with their number of rows.
    """
    sources = Sources(spark, root)
    _written(repairs.repaired_spellings(sources), spellings_out, "repaired-spellings")
    stored, repaired = (Study(s, config).cohort_volumes() for s in (sources, repairs.repaired_sources(sources)))
    return repairs.volume_differences(stored, repaired)


def rolling_active_riders(spark: SparkSession, root: str, riders_out: str | None = None, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Distinct program riders of the last week, 4 weeks, quarter and year, per region and over all.

    The riders of each week are written to ``riders_out``, from which any other run of weeks can be counted.
    """
    since = config.activation_since
    weekly = _written(trends.weekly_riders(_study(spark, root, config).sources.activities, since), riders_out, "weekly-riders")
    first = dt.date.fromisoformat(since) + dt.timedelta(7 * 52)
    return trends.rolling_riders(weekly, first - dt.timedelta(first.weekday()), config.last_week)


def seasonally_adjusted_rides(spark: SparkSession, root: str, config: LaunchConfig = DEFAULT) -> DataFrame:
    """Weekly program rides split into level, season and rest; the season comes from the years before the launch year."""
    first = config.season_start + dt.timedelta(-config.season_start.weekday() % 7)
    weekly = trends.weekly_program_rides(_study(spark, root, config).sources.activities, first, config.last_week)
    return trends.seasonally_adjusted(weekly, first + dt.timedelta(7 * 26))


# Streaming ----------------------------------------------------------------------------


def stream_qualifying_activities(
    spark: SparkSession, root: str, folder: str | None = None, max_files_per_trigger: int | None = None, config: LaunchConfig = DEFAULT
) -> DataFrame:
    """Run the qualifying-ride stream over the arriving ride files; return the sink.

    ``folder`` holds the sink and the checkpoint; rerunning with the same
    folder resumes from the checkpoint without losing or repeating a ride.
    """
    folder = folder or run_folder(spark, "stream-qualifying")
    rides = streams.read_ride_stream(spark, streams.stream_source_path(root), max_files_per_trigger)
    query = streams.start_qualifying_sink(
        rides, f"{folder}/sink", f"{folder}/checkpoint", since=config.activity_since
    )
    query.awaitTermination()
    return streams.read_qualifying_sink(spark, f"{folder}/sink")


def stream_weekly_program_rides(
    spark: SparkSession, root: str, folder: str | None = None, max_files_per_trigger: int | None = None, config: LaunchConfig = DEFAULT
) -> DataFrame:
    """Run the weekly program-ride count stream; return the current counts."""
    folder = folder or run_folder(spark, "stream-weekly")
    rides = streams.read_ride_stream(spark, streams.stream_source_path(root), max_files_per_trigger)
    query = streams.start_weekly_program_rides(
        rides, f"{folder}/sink", f"{folder}/checkpoint", since=config.activity_since
    )
    query.awaitTermination()
    return streams.read_weekly_program_rides(spark, f"{folder}/sink")


def incrementality_report_by_region(
    spark: SparkSession, root: str, models_path: str | None = None, table: str | None = None, config: LaunchConfig = DEFAULT
) -> DataFrame:
    """The ARIMAX report per region: one model per (region, activation type), all in one job.

    Uses the stored per-region model table at ``models_path`` (fitting and
    storing it first when none is given).  A series whose model could not be
    fitted has no counterfactual, so its shares and dependent columns are null.
    """
    s = _study(spark, root, config)
    if models_path is None:
        models = arimax.fit_models(s.series_by_region, REGION_KEYS, s.config)
        path = _run_output(spark, None, "arimax-region-models")
        if path is not None:
            arimax.save_models(models, path)
            models = arimax.load_models(spark, path, REGION_KEYS)
    else:
        models = arimax.load_models(spark, models_path, REGION_KEYS)
    counterfactual = arimax.forecast(s.series_by_region, models, REGION_KEYS, s.config)
    result = s.report_by_region(counterfactual)
    if table is not None:
        keyed = result.withColumn("region_key", partition_key("region"))
        replace_table(keyed, table, ["region_key"])
    return result

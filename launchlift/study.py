"""One study: the source tables plus parameters, wired into lazy plans.

``Study`` builds each intermediate DataFrame once and hands the same object
to every consumer.  Intermediates with several consumers are written to the session's
checkpoint folder when first asked for, which runs Spark jobs; all else stays lazy.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchlift.config import DEFAULT, LaunchConfig
from launchlift.plans import activations, facts, lifts, ols, outcomes, report, volumes
from launchlift.sources.sinks import run_folder
from launchlift.sources.tables import Sources


class Study:
    """Lazy plan graph of the fact build, series, counterfactual and report."""

    def __init__(self, sources: Sources, config: LaunchConfig = DEFAULT, stage: bool | None = None) -> None:
        self.sources = sources
        self.config = config
        self._folder = None
        if stage is None or stage:
            try:
                self._folder = run_folder(sources.spark, "study")
            except RuntimeError:
                if stage:
                    raise

    @classmethod
    def load(
        cls, spark: SparkSession, root: str, config: LaunchConfig = DEFAULT, stage: bool | None = None
    ) -> "Study":
        return cls(Sources(spark, root), config, stage)

    @property
    def spark(self) -> SparkSession:
        return self.sources.spark

    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write a shared intermediate once and read it back.

        Member rides, members, profile activations, ride classes and the
        weekly series feed several consumers each; writing them to the session's
        checkpoint folder cuts the lineage, so every consumer scans a
        finished table (with pruning and size statistics) instead of
        re-deriving it from the raw sources.  Without a checkpoint folder the
        plan stays lazy.
        """
        if self._folder is None:
            return df
        path = f"{self._folder}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    # Fact build ---------------------------------------------------------

    @cached_property
    def qualifying(self) -> DataFrame:
        return facts.qualifying_activities(self.sources.activities, self.config.activity_since)

    @cached_property
    def recorded_program_rides(self) -> DataFrame:
        return facts.enterprise_recorded(
            self.qualifying, self.sources.enterprise, self.config.activity_since
        )

    @cached_property
    def member_rides(self) -> DataFrame:
        members = facts.program_members(self.recorded_program_rides)
        rides = facts.member_activity(self.qualifying, self.recorded_program_rides, members)
        return self._stage(rides, "member_rides")

    @cached_property
    def members(self) -> DataFrame:
        # Every recorded program ride is a member ride, so the members are the
        # riders of the staged program rides.
        program = self.member_rides.where("is_program")
        return self._stage(facts.program_members(program), "members")

    @cached_property
    def financials(self) -> DataFrame:
        return facts.activity_financials(self.sources.financials, self.config.activity_since)

    @cached_property
    def collapsed_tags(self) -> DataFrame:
        return facts.collapse_tags(self.sources.tags, self.config.activity_since)

    @cached_property
    def tagged_program_rides(self) -> DataFrame:
        return facts.program_ride_tags(self.member_rides, self.collapsed_tags)

    @cached_property
    def usage(self) -> DataFrame:
        return facts.profile_usage_counts(self.ride_classes)

    @cached_property
    def most_used(self) -> DataFrame:
        return facts.most_used_profile(self.usage)

    @cached_property
    def event_bounds(self) -> DataFrame:
        return facts.profile_event_bounds(self.sources.profile_events, self.config.events_since)

    @cached_property
    def profile_activation(self) -> DataFrame:
        activation = facts.profile_first_activation(self.profile_first_rides, self.sources.orgs)
        return self._stage(activation, "profile_activation")

    @cached_property
    def profile_first_rides(self) -> DataFrame:
        return facts.profile_first_rides(
            self.sources.tags, self.sources.enterprise, self.members, self.config.activation_since
        )

    @cached_property
    def entity_activation(self) -> DataFrame:
        return facts.entity_first_activation(
            self.sources.activities, self.members, self.config.activation_since
        )

    @cached_property
    def ride_classes(self) -> DataFrame:
        classes = facts.ride_program_class(
            self.tagged_program_rides, self.profile_activation, self.config.legacy_cutoff
        )
        return self._stage(classes, "ride_classes")

    @cached_property
    def cohorts(self) -> DataFrame:
        # Each query reads the cohorts once, so they stay part of its plan.
        return facts.entity_cohorts(
            self.members,
            self.sources.users,
            self.most_used,
            self.profile_activation,
            self.entity_activation,
            self.config,
        )

    @cached_property
    def profile_times(self) -> DataFrame:
        return facts.profile_times(self.event_bounds, self.profile_activation)

    @cached_property
    def activity_profile_times(self) -> DataFrame:
        return facts.activity_profile_times(
            self.member_rides,
            self.sources.users,
            self.collapsed_tags,
            self.profile_times,
            self.cohorts,
            self.config,
        )

    @cached_property
    def activity_facts(self) -> DataFrame:
        return facts.labelled_rides(
            self.member_rides,
            self.ride_classes,
            self.profile_times,
            self.cohorts,
            self.config,
        )

    @cached_property
    def activated_riders(self) -> DataFrame:
        return self._stage(outcomes.activated_riders(self.cohorts, self.config), "activated_riders")

    # Activations and series ---------------------------------------------

    def latest_activation(self, pick: str = "latest") -> DataFrame:
        return facts.latest_activation_per_entity(self.ride_classes, self.sources.users, pick)

    @cached_property
    def latest(self) -> DataFrame:
        return self.latest_activation("latest")

    @cached_property
    def weekly_activations(self) -> DataFrame:
        return activations.weekly_activations(self.latest)

    @cached_property
    def series(self) -> DataFrame:
        series = activations.activation_series(self.weekly_activations, self.config.last_week)
        return self._stage(series, "series")

    @cached_property
    def latest_by_region(self) -> DataFrame:
        return activations.latest_by_region(
            self.latest, activations.entity_program_regions(self.member_rides)
        )

    @cached_property
    def weekly_activations_by_region(self) -> DataFrame:
        return activations.weekly_activations(self.latest_by_region, ["region"])

    @cached_property
    def series_by_region(self) -> DataFrame:
        series = activations.activation_series(
            self.weekly_activations_by_region, self.config.last_week, ["region"]
        )
        return self._stage(series, "series_by_region")

    # Least-squares counterfactual ----------------------------------------

    def ols_models(self, keys: tuple[str, ...] = ("activation_type",)) -> DataFrame:
        series = self.series if keys == ("activation_type",) else self.series_by_region
        return ols.fit_ols(ols.training_rows(series, self.config.launch), list(keys))

    def ols_counterfactual(self, keys: tuple[str, ...] = ("activation_type",)) -> DataFrame:
        series = self.series if keys == ("activation_type",) else self.series_by_region
        return ols.counterfactual(
            series, self.ols_models(keys), list(keys), self.config.launch, self.config.last_week
        )

    # Volumes and report --------------------------------------------------

    @cached_property
    def lifts(self) -> DataFrame:
        return lifts.resolve_lifts(self.sources.lifts)

    def cohort_rides(self, program_only: bool = False) -> DataFrame:
        return volumes.managed_cohort_rides(
            self.member_rides, self.cohorts, self.config, program_only=program_only
        )

    def cohort_volumes(
        self, cutoff: str = "start_of_day", program_only: bool = False, by_region: bool = False
    ) -> DataFrame:
        rides = self.cohort_rides(program_only)
        if not by_region:
            return volumes.cohort_weekly_volumes(rides, self.config, cutoff=cutoff)
        regions = self.member_rides.select("region").distinct()
        return volumes.cohort_weekly_volumes(
            rides, self.config, keys=["region"], keys_df=regions, cutoff=cutoff
        )

    def report(self, counterfactual: DataFrame, rounding: bool = True) -> DataFrame:
        return report.incrementality_report(
            self.cohort_volumes(), counterfactual, self.lifts, self.config, rounding=rounding
        )

    def report_by_region(self, counterfactual: DataFrame | None = None) -> DataFrame:
        """Per-region report; least squares unless a per-region forecast is given."""
        cf = counterfactual if counterfactual is not None else self.ols_counterfactual(
            ("region", "activation_type")
        )
        return report.incrementality_report(
            self.cohort_volumes(by_region=True),
            cf,
            self.lifts,
            self.config,
            keys=["region"],
        )


class RideStudy(Study):
    """A study that reads the stored labelled ride table in place of the raw rides.

    Labels of riders and profiles come with the rides, so series, volumes and reports need no further
    table but the users' first rides and the lifts.
    """

    def __init__(
        self, sources: Sources, rides: DataFrame, config: LaunchConfig = DEFAULT, lift_rows: DataFrame | None = None
    ) -> None:
        super().__init__(sources, config)
        self.rides = rides
        if lift_rows is not None:
            self.sources = sources.with_tables(lifts=lift_rows)

    @cached_property
    def member_rides(self) -> DataFrame:
        return self.rides.select("activity_id", "entity_id", "requested_at", "region", "is_program", "ds")

    @cached_property
    def ride_classes(self) -> DataFrame:
        return self.rides.where("is_program").select(
            "activity_id", "entity_id", "profile_id", "program_type", "profile_activated_at", "program_class"
        )

    @cached_property
    def cohorts(self) -> DataFrame:
        labels = [c for c in facts.COHORT_COLUMNS if c != "entity_id"]
        return self.rides.groupBy("entity_id").agg(*(F.first(c).alias(c) for c in labels))

    def cohort_rides(self, program_only: bool = False) -> DataFrame:
        return volumes.labelled_cohort_rides(self.rides, self.config, program_only)

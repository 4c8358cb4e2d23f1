"""How reported volumes settle: the weekly volumes as every weekly run saw them.

A row counts in all runs dated after its arrival. So instead of building the study anew for each run, every
aggregate is taken once per key and first run that knows the rows, and these few rows are then carried on to
the later runs. The raw tables are read once, however many runs there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchlift.config import LaunchConfig
from launchlift.functions.dates import week_start
from launchlift.functions.labels import COHORTS
from launchlift.operators.relational import shuffled
from launchlift.plans import facts
from launchlift.plans.volumes import activation_bound
from launchlift.sources.tables import Sources, is_exactly, scan_since

WEEK = "INTERVAL 7 DAYS"


class WeeklyRuns:
    """What was known in each of the weekly runs from ``first`` to ``last``, both Mondays."""

    def __init__(self, sources: Sources, config: LaunchConfig, first: dt.date, last: dt.date) -> None:
        self.sources, self.config, self.first, self.last = sources, config, first, last

    def first_run(self, ds: str = "ds") -> Column:
        """The first run that knows a row: the first Monday after the day ``ds``."""
        return F.greatest(F.lit(self.first), F.date_add(week_start(ds), 7))

    def carried_on(self, df: DataFrame) -> DataFrame:
        """Each row once for its own ``run`` and for every later one."""
        return df.withColumn("run", F.explode(F.sequence("run", F.lit(self.last), F.expr(WEEK))))

    def cohorts(self, program_rides: DataFrame, members: DataFrame) -> DataFrame:
        """Every member's labels in each run."""
        activation = facts.profile_first_activation(self.profile_first_rides(members), self.sources.orgs, ["run"])
        return facts.entity_cohorts(
            shuffled(self.carried_on(members)),
            self.sources.users,
            shuffled(facts.most_used_profile(self.usage(program_rides), ["run"])),
            shuffled(activation),
            shuffled(self.first_activation()),
            self.config,
            ["run"],
        )

    def usage(self, program_rides: DataFrame) -> DataFrame:
        """Rides per rider, profile and raw type in each run.

        A late tag can change a ride's profile. The ride then counts for the old one up to that run only.
        """
        tags = scan_since(self.sources.tags, self.config.activity_since)
        events = program_rides.select("activity_id", "entity_id", "run", F.col("run").alias("known")).unionByName(
            tags.select("activity_id", "profile_id", "program_type", self.first_run().alias("run")), allowMissingColumns=True
        )
        changes = events.groupBy("activity_id", "run").agg(
            *(F.min(c).alias(c) for c in ("profile_id", "program_type", "entity_id", "known"))
        )
        ride = Window.partitionBy("activity_id")
        so_far = ride.orderBy("run")
        states = changes.select(
            "run",
            F.lead("run").over(so_far).alias("until"),
            *(F.min(c).over(so_far).alias(c) for c in ("profile_id", "program_type")),
            *(F.min(c).over(ride).alias(c) for c in ("entity_id", "known")),
        ).where("run >= known")
        step = lambda run, n: F.struct(F.col(run).alias("run"), F.lit(n).alias("rides"))
        keys = ["entity_id", "profile_id", "program_type", "run"]
        steps = states.select(*keys[:3], F.inline(F.array(step("run", 1), step("until", -1)))).where("run is not null")
        net = steps.groupBy(*keys).agg(F.sum("rides").alias("rides"))
        return self.carried_on(net).groupBy(*keys).agg(F.sum("rides").alias("rides")).where("rides > 0")

    def profile_first_rides(self, members: DataFrame) -> DataFrame:
        """Each profile's first finished enterprise ride by a member, as known in each run."""
        since = self.config.activation_since
        tags = scan_since(self.sources.tags, since).where("profile_id is not null")
        rides = scan_since(self.sources.enterprise, since).where(is_exactly("status", facts.FINISHED))
        pairs = (
            rides.withColumn("ride_run", self.first_run())
            .join(shuffled(members.withColumnRenamed("run", "member_run")), "entity_id")
            .join(shuffled(tags.select("activity_id", "profile_id", self.first_run().alias("tag_run"))), "activity_id")
            .withColumn("run", F.greatest("ride_run", "member_run", "tag_run"))
        )
        firsts = pairs.groupBy("profile_id", "run").agg(F.min(facts.first_ride_order()).alias("first"))
        return self.carried_on(firsts).groupBy("profile_id", "run").agg(F.min("first").alias("first"))

    def first_activation(self) -> DataFrame:
        """Each rider's first qualifying program ride, as known in each run."""
        rides = scan_since(self.sources.activities, self.config.activation_since)
        rides = rides.where(facts.qualifying_condition() & F.col("is_program"))
        firsts = rides.groupBy("entity_id", self.first_run().alias("run")).agg(F.min("requested_at").alias("at"))
        return self.carried_on(firsts).groupBy("entity_id", "run").agg(F.min("at").alias("first_activated_at"))

    def managed_riders(self, program_rides: DataFrame, members: DataFrame) -> DataFrame:
        """Labels of the riders whose rides the volumes count, in each run."""
        return self.cohorts(program_rides, members).where(
            (F.col("main_program_class") == "managed") & F.col("cohort").isin(*COHORTS)
        )

    def rides(self, stage=lambda df, name: df) -> tuple[DataFrame, DataFrame, DataFrame]:
        """All qualifying rides, the recorded program rides and their riders, with the first run that knows them."""
        since = self.config.activity_since
        rides = facts.qualifying_activities(self.sources.activities, since).withColumn("ride_run", self.first_run())
        recorded = scan_since(self.sources.enterprise, since).groupBy("activity_id").agg(F.min(self.first_run()).alias("run"))
        program = stage(
            rides.where("kind = 'program'")
            .join(shuffled(recorded), "activity_id")
            .select("activity_id", "entity_id", "requested_at", F.greatest("ride_run", "run").alias("run")),
            "program_rides",
        )
        return rides, program, stage(program.groupBy("entity_id").agg(F.min("run").alias("run")), "members")

    def latest_weeks(self, stage=lambda df, name: df) -> tuple[DataFrame, DataFrame]:
        """What each run needs to count the week before it: that week's rides, and the managed riders.

        Rides have the first run that knows them. A personal ride counts once its rider is a member, so in the
        runs that list the rider.
        """
        rides, program, members = self.rides(stage)
        personal = rides.where("kind = 'personal'").select("entity_id", "requested_at", F.col("ride_run").alias("run"))
        both = program.select(*personal.columns, F.lit(True).alias("is_program")).unionByName(
            personal.withColumn("is_program", F.lit(False))
        )
        recent = both.where(week_start("requested_at").between(F.date_sub(F.lit(self.first), 7), F.date_sub(F.lit(self.last), 7)))
        riders = self.managed_riders(program, members).select(
            "run", "entity_id", "cohort", "main_program_class", "main_activated_at"
        )
        return stage(recent, "rides"), stage(riders, "riders")

    def volumes(self, stage=lambda df, name: df) -> DataFrame:
        """Managed rides per ``run_date``, ``week`` and ``cohort``, and their ``change`` since the run before.

        ``stage`` may write a table that is used several times, and return it.
        """
        rides, program, members = self.rides(stage)

        # Rides are counted per rider and week before anything is joined, so a rider with very many is no burden.
        counted = lambda df, run: df.groupBy("entity_id", week_start("requested_at").alias("week"), F.col(run).alias("known")).agg(
            F.count("*").alias("rides")
        )
        personal = counted(rides.where("kind = 'personal'"), "ride_run").join(shuffled(members), "entity_id")
        weekly = counted(program, "run").unionByName(
            personal.select("entity_id", "week", F.greatest("known", "run").alias("known"), "rides")
        )
        riders = self.managed_riders(program, members)
        seen = (
            weekly.where(F.col("week") >= F.lit(self.config.launch))
            .join(shuffled(riders.select("entity_id", "run", "cohort", "main_activated_at")), "entity_id")
            .where((F.col("known") <= F.col("run")) & (F.col("week") < F.col("run")) & activation_bound(self.config))
            .groupBy("run", "week", "cohort")
            .agg(F.sum("rides").alias("volume"))
        )
        frame = (
            self.sources.spark.range(1)
            .select(F.explode(F.sequence(F.lit(self.first), F.lit(self.last), F.expr(WEEK))).alias("run"))
            .withColumn("week", F.explode(F.sequence(F.lit(self.config.launch), F.date_sub("run", 7), F.expr(WEEK))))
            .withColumn("cohort", F.explode(F.array(*map(F.lit, COHORTS))))
        )
        volume = F.coalesce("volume", F.lit(0)).cast("long")
        before = F.lag("volume").over(Window.partitionBy("week", "cohort").orderBy("run"))
        return (
            frame.join(seen, ["run", "week", "cohort"], "left")
            .select(F.col("run").alias("run_date"), "run", "week", "cohort", volume.alias("volume"))
            .withColumn("change", F.col("volume") - before)
            .drop("run")
        )

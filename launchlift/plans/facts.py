"""Fact build: members, their rides, profiles, activations and cohorts.

Every function takes DataFrames and returns a lazy DataFrame.  The plan is
written so that Catalyst can push every day bound into the Parquet scans and
so that each large join shuffles once on its key:

* rides are joined on ``activity_id`` (unique per ride, no skew);
* rides meet entity-grain tables on ``entity_id`` and profile-grain tables on
  ``profile_id``.  One shared corporate rider can hold a large share of all
  rides, so those joins rely on AQE skew-join splitting (or on a broadcast when
  the entity or profile side is below Spark's size threshold);
* every aggregate is decomposable (min, max, count, sum), so map-side partial
  aggregation collapses hot keys before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlift.config import LaunchConfig
from launchlift.functions.dates import on_or_after
from launchlift.functions.labels import (
    classify_activation,
    classify_cohort,
    classify_program,
    classify_subcohort,
)
from launchlift.operators.relational import top_per_key
from launchlift.sources.tables import is_exactly, scan_since

FINISHED = "finished"
COHORT_COLUMNS = (
    "entity_id",
    "main_profile_id",
    "main_program_type",
    "main_program_class",
    "main_activated_at",
    "signup_at",
    "signup_after_launch",
    "first_activated_at",
    "cohort",
    "subcohort",
)


def qualifying_condition() -> F.Column:
    """Finished (exact text), not concierge, paid.

    For use in filters, where a null fails like a false; so the plain comparisons
    reach the Parquet scan.
    """
    return (F.col("status") == FINISHED) & ~F.col("is_concierge") & F.col("payment").isNotNull()


def qualifying_activities(activities: DataFrame, since: str | None) -> DataFrame:
    """Qualifying rides from ``since``, one per ride, marked program or personal.

    Rows sharing an ``activity_id`` are identical copies, so keeping one per id
    is exact.  The dedup shuffles on ``activity_id``, which is never skewed.
    """
    rides = scan_since(activities, since).where(
        qualifying_condition() & F.col("is_program").isNotNull()
    )
    marked = rides.select(
        "activity_id",
        "entity_id",
        "requested_at",
        "region",
        "payment",
        F.when(F.col("is_program"), F.lit("program")).otherwise(F.lit("personal")).alias("kind"),
        "ds",
    )
    return marked.repartition("activity_id").distinct()


def enterprise_recorded(qualifying: DataFrame, enterprise: DataFrame, since: str | None) -> DataFrame:
    """Qualifying program rides that the enterprise system also recorded."""
    recorded = scan_since(enterprise, since).select("activity_id")
    return qualifying.where(F.col("kind") == "program").join(recorded, "activity_id", "left_semi")


def program_members(recorded_program_rides: DataFrame) -> DataFrame:
    """Distinct riders of enterprise-recorded qualifying program rides."""
    return recorded_program_rides.select("entity_id").distinct()


def member_activity(
    qualifying: DataFrame, recorded_program_rides: DataFrame, members: DataFrame
) -> DataFrame:
    """Recorded program rides plus every personal ride of the same members."""
    personal = qualifying.where(F.col("kind") == "personal").join(
        members, "entity_id", "left_semi"
    )
    cols = ["activity_id", "entity_id", "requested_at", "region", "ds"]
    return recorded_program_rides.select(*cols, F.lit(True).alias("is_program")).unionByName(
        personal.select(*cols, F.lit(False).alias("is_program"))
    ).select("activity_id", "entity_id", "requested_at", "region", "is_program", "ds")


def activity_financials(financials: DataFrame, since: str | None) -> DataFrame:
    """Exact decimal sums of bookings, net revenue and margin per ride."""
    lines = scan_since(financials, since)
    return lines.groupBy("activity_id").agg(
        *(F.sum(c).alias(c) for c in ("bookings", "net_revenue", "margin"))
    )


def collapse_tags(tags: DataFrame, since: str | None) -> DataFrame:
    """One tag per ride: least profile and least raw type, chosen independently."""
    return (
        scan_since(tags, since)
        .groupBy("activity_id")
        .agg(F.min("profile_id").alias("profile_id"), F.min("program_type").alias("program_type"))
    )


def program_ride_tags(member_rides: DataFrame, collapsed: DataFrame) -> DataFrame:
    """Member program rides with their collapsed tag (null when untagged)."""
    return member_rides.where(F.col("is_program")).join(collapsed, "activity_id", "left")


def profile_usage_counts(tagged_program_rides: DataFrame) -> DataFrame:
    """Program rides per (entity, profile, raw type); nulls form their own groups.

    Rides are unique per ``activity_id`` here, so a row count is the distinct
    ride count, without a distinct aggregation.
    """
    return tagged_program_rides.groupBy("entity_id", "profile_id", "program_type").agg(
        F.count(F.lit(1)).alias("rides")
    )


def most_used_profile(usage: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each entity's most-used profile; ties to the lower profile, then type.

    ``by`` names columns that tell several states of the same entities apart.
    """
    best = top_per_key(
        usage,
        ["entity_id", *by],
        [
            F.col("rides").desc(),
            F.col("profile_id").asc_nulls_last(),
            F.col("program_type").asc_nulls_last(),
        ],
    )
    return best.select(
        "entity_id",
        *by,
        F.col("profile_id").alias("main_profile_id"),
        F.col("program_type").alias("main_program_type"),
        "rides",
    )


def profile_event_bounds(events: DataFrame, since: str | None) -> DataFrame:
    """First and last created-or-updated event of each profile."""
    return (
        scan_since(events, since)
        .groupBy("profile_id")
        .agg(F.min("occurred_at").alias("created_at"), F.max("occurred_at").alias("last_event_at"))
    )


def profile_first_rides(
    tags: DataFrame, enterprise: DataFrame, members: DataFrame, since: str | None
) -> DataFrame:
    """Each profile's earliest finished enterprise ride as a struct ``first``.

    Raw tag rows are paired with finished enterprise rows of members.  The
    earliest pair wins, ties to the lower ride id and then the lower
    organisation (nulls last); pairs without a time never win.  The minimum
    of the struct is decomposable, so firsts of parts of the rides can be merged.
    """
    tag_rows = scan_since(tags, since).where(F.col("profile_id").isNotNull()).select(
        "activity_id", "profile_id"
    )
    finished = (
        scan_since(enterprise, since)
        .where(is_exactly("status", FINISHED))
        .join(members, "entity_id", "left_semi")
        .select("activity_id", "org_id", "requested_at")
    )
    pairs = tag_rows.join(finished, "activity_id")
    return pairs.groupBy("profile_id").agg(F.min(first_ride_order()).alias("first"))


def first_ride_order() -> F.Column:
    """What makes a ride a profile's first one: the least of this struct."""
    return F.when(
        F.col("requested_at").isNotNull(),
        F.struct(
            F.col("requested_at"),
            F.col("activity_id"),
            F.col("org_id").isNull().alias("org_missing"),
            F.col("org_id"),
        ),
    )


def profile_first_activation(first_rides: DataFrame, orgs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Activation time of each profile, with the organisation of its first ride and that one's eligibility."""
    first = first_rides.select(
        "profile_id", *by, F.col("first.requested_at").alias("activated_at"), F.col("first.org_id").alias("org_id")
    )
    return first.join(orgs.select("org_id", "eligibility"), "org_id", "left").select(
        "profile_id", *by, "activated_at", "org_id", "eligibility"
    )


def entity_first_activation(
    activities: DataFrame, members: DataFrame, since: str | None
) -> DataFrame:
    """Each member's first qualifying program ride over the long history.

    Rides are reduced to one row per rider before the join, so that a rider with very many
    rides is no burden to one task.
    """
    rides = scan_since(activities, since).where(qualifying_condition() & F.col("is_program"))
    first = rides.groupBy("entity_id").agg(F.min("requested_at").alias("first_activated_at"))
    return members.join(first, "entity_id", "left")


def ride_program_class(
    tagged_program_rides: DataFrame, first_activation: DataFrame, legacy_cutoff: dt.datetime
) -> DataFrame:
    """Program class of each member program ride from its own tagged profile."""
    activation = first_activation.select(
        "profile_id", F.col("activated_at").alias("profile_activated_at"), "eligibility"
    )
    rides = tagged_program_rides.join(activation, "profile_id", "left")
    return rides.select(
        "activity_id",
        "entity_id",
        "profile_id",
        "program_type",
        "profile_activated_at",
        "eligibility",
        classify_program(
            "program_type", "profile_activated_at", "eligibility", legacy_cutoff
        ).alias("program_class"),
    )


def entity_cohorts(
    members: DataFrame,
    users: DataFrame,
    most_used: DataFrame,
    first_activation: DataFrame,
    entity_first: DataFrame,
    config: LaunchConfig,
    by: Sequence[str] = (),
) -> DataFrame:
    """Main profile, class, signup, first activation, cohort and sub-cohort per member.

    With ``by``, all tables but ``users`` hold several states, told apart by these columns.
    """
    main_activation = first_activation.select(
        *by,
        F.col("profile_id").alias("main_profile_id"),
        F.col("activated_at").alias("main_activated_at"),
        F.col("eligibility").alias("main_eligibility"),
    )
    base = (
        members.join(users.select("entity_id", "signup_at"), "entity_id")
        .join(most_used.drop("rides"), ["entity_id", *by], "left")
        .join(main_activation, ["main_profile_id", *by], "left")
        .join(entity_first, ["entity_id", *by], "left")
    )
    labelled = base.withColumns(
        {
            "main_program_class": classify_program(
                "main_program_type", "main_activated_at", "main_eligibility", config.legacy_cutoff
            ),
            "signup_after_launch": on_or_after("signup_at", config.launch_ts),
        }
    )
    labelled = labelled.withColumn(
        "cohort", classify_cohort("first_activated_at", "signup_after_launch", config.launch_ts)
    ).withColumn("subcohort", classify_subcohort("cohort", "main_program_class"))
    return labelled.select(*by, *COHORT_COLUMNS)


def profile_times(event_bounds: DataFrame, first_activation: DataFrame) -> DataFrame:
    """Creation and activation time per profile: one profile-grain dimension."""
    return event_bounds.select("profile_id", "created_at").join(
        first_activation.select("profile_id", "activated_at"), "profile_id", "full"
    )


def activity_profile_times(
    member_rides: DataFrame,
    users: DataFrame,
    collapsed: DataFrame,
    times: DataFrame,
    cohorts: DataFrame,
    config: LaunchConfig,
) -> DataFrame:
    """Own and main profile of each labelled ride with their times and launch flags."""
    rides = member_rides.join(users.select("entity_id"), "entity_id", "left_semi")
    # Only program rides meet the profiles; personal ones would all join on a null profile.
    program = rides.where("is_program").select("activity_id").join(
        collapsed.select("activity_id", "profile_id"), "activity_id"
    )
    program = program.join(
        times.select(
            "profile_id",
            F.col("created_at").alias("profile_created_at"),
            F.col("activated_at").alias("profile_activated_at"),
        ),
        "profile_id",
        "left",
    )
    own = rides.join(program, "activity_id", "left")
    main = cohorts.select("entity_id", "main_profile_id", "signup_after_launch").join(
        times.select(
            F.col("profile_id").alias("main_profile_id"),
            F.col("created_at").alias("main_created_at"),
            F.col("activated_at").alias("main_activated_at"),
        ),
        "main_profile_id",
        "left",
    )
    out = own.join(main, "entity_id", "left")
    return out.select(
        "activity_id",
        "entity_id",
        "profile_id",
        "profile_created_at",
        "profile_activated_at",
        "main_profile_id",
        "main_created_at",
        "main_activated_at",
        on_or_after("requested_at", config.launch_ts).alias("requested_after_launch"),
        F.coalesce(F.col("signup_after_launch"), F.lit(False)).alias("signup_after_launch"),
    )


def labelled_rides(
    member_rides: DataFrame,
    ride_classes: DataFrame,
    times: DataFrame,
    cohorts: DataFrame,
    config: LaunchConfig,
) -> DataFrame:
    """The labelled ride table: one row per member ride with a users row.

    Program rides get their profile's times first and join on ``activity_id``; every
    entity-grain attribute (main profile, its times, signup, cohort) is assembled at entity
    grain and joined once on ``entity_id``. Cohorts hold just the members with a users row.
    ``ds`` is the day of the request.
    """
    classes = ride_classes.select("activity_id", "profile_id", "program_type", "program_class").join(
        times.select(
            "profile_id",
            F.col("created_at").alias("profile_created_at"),
            F.col("activated_at").alias("profile_activated_at"),
        ),
        "profile_id",
        "left",
    )
    # Personal rides have no class, so only program rides are shuffled to meet theirs.
    program = member_rides.where("is_program").join(classes, "activity_id", "left")
    own = program.unionByName(member_rides.where("not is_program"), allowMissingColumns=True)
    entity = cohorts.join(
        times.select(
            F.col("profile_id").alias("main_profile_id"),
            F.col("created_at").alias("main_created_at"),
        ),
        "main_profile_id",
        "left",
    )
    out = own.join(entity, "entity_id")
    return out.select(
        "entity_id",
        "activity_id",
        F.to_date("requested_at").alias("ds"),
        "requested_at",
        "region",
        "is_program",
        "profile_id",
        "program_type",
        "program_class",
        "main_profile_id",
        "main_program_type",
        "main_program_class",
        "signup_at",
        "profile_created_at",
        "profile_activated_at",
        "main_created_at",
        "main_activated_at",
        "signup_after_launch",
        on_or_after("requested_at", config.launch_ts).alias("requested_after_launch"),
        "cohort",
        "subcohort",
        "first_activated_at",
    )


def latest_activation_per_entity(
    ride_classes: DataFrame, users: DataFrame, pick: str = "latest"
) -> DataFrame:
    """Each member's most recently (or first) activated profile, with NP/PP.

    Candidates are the distinct profiles of the member's program rides; a hot
    rider holds few profiles, so the distinct step collapses its rides map-side.
    """
    if pick not in ("latest", "first"):
        raise ValueError("pick must be 'latest' or 'first'")
    candidates = ride_classes.select(
        "entity_id", "profile_id", "program_type", "program_class", "profile_activated_at"
    ).distinct()
    candidates = candidates.join(users.select("entity_id", "first_activity_at"), "entity_id")
    when = F.col("profile_activated_at")
    chosen = top_per_key(
        candidates,
        ["entity_id"],
        [
            when.desc_nulls_last() if pick == "latest" else when.asc_nulls_last(),
            F.col("profile_id").asc_nulls_last(),
            F.col("program_type").asc_nulls_last(),
            F.col("program_class").asc_nulls_last(),
        ],
    )
    return chosen.select(
        "entity_id",
        "profile_id",
        "program_type",
        "program_class",
        "profile_activated_at",
        "first_activity_at",
        classify_activation("profile_activated_at", "first_activity_at").alias("activation_type"),
        F.trunc(F.to_date("profile_activated_at"), "week").alias("week"),
    )

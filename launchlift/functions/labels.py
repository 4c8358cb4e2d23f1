"""Label rules: program class, launch cohort and sub-cohort."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw program types that the reward can manage, and the eligibility value that
# makes an organisation's rides managed.  Both compare as exact text.
REWARD_TYPES = ("autopay", "manual expense")
ELIGIBLE = "Eligible"
CLASSES = ("managed", "organic")
COHORTS = ("existing", "converted", "new")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def classify_program(
    program_type: str | Column,
    activated_at: str | Column,
    eligibility: str | Column,
    legacy_cutoff: dt.datetime,
) -> Column:
    """Clean program class; the first matching rule wins.

    Untyped profiles are ``legacy`` when they activated before the cutoff and
    ``organic`` after it; reward types are ``managed`` only for eligible
    organisations; everything else keeps its raw type.
    """
    t, a, e = _col(program_type), _col(activated_at), _col(eligibility)
    cutoff = F.lit(legacy_cutoff)
    return (
        F.when(t.isNull() & (a < cutoff), F.lit("legacy"))
        .when(t.isNull() & (a >= cutoff), F.lit("organic"))
        .when(t.isin(*REWARD_TYPES) & (e == F.lit(ELIGIBLE)), F.lit("managed"))
        .when(t.isin(*REWARD_TYPES), F.lit("organic"))
        .otherwise(t)
    )


def classify_cohort(
    first_activated_at: str | Column, signup_after_launch: str | Column, launch: dt.datetime
) -> Column:
    """existing, converted or new by first activation and signup; unknown on null."""
    first, after = _col(first_activated_at), _col(signup_after_launch)
    launch_ts = F.lit(launch)
    return (
        F.when(first.isNull(), F.lit("unknown"))
        .when((first >= launch_ts) & ~after, F.lit("converted"))
        .when((first >= launch_ts) & after, F.lit("new"))
        .otherwise(F.lit("existing"))
    )


def classify_subcohort(cohort: str | Column, program_class: str | Column) -> Column:
    """cohort-class for managed or organic classes of a known cohort, else unknown."""
    c, k = _col(cohort), _col(program_class)
    valid = (c != F.lit("unknown")) & k.isin(*CLASSES)
    return F.when(F.coalesce(valid, F.lit(False)), F.concat_ws("-", c, k)).otherwise(
        F.lit("unknown")
    )


def classify_activation(
    activated_at: str | Column, first_activity_at: str | Column, hours: int = 24
) -> Column:
    """PP when the profile activated at least a day after the first ride, else NP."""
    bound = _col(first_activity_at) + F.expr(f"INTERVAL {int(hours)} HOURS")
    return F.when(
        F.coalesce(_col(activated_at) >= bound, F.lit(False)), F.lit("PP")
    ).otherwise(F.lit("NP"))

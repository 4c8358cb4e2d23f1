"""Long views of program rides: how many riders return, and what the time of year accounts for."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from launchlift.functions.dates import iso_week, week_start
from launchlift.functions.numeric import safe_ratio
from launchlift.operators.relational import join_keys
from launchlift.plans.facts import qualifying_condition
from launchlift.sources.tables import scan_since

#: Weeks over which active riders are counted: the last one, four, a quarter and a year.
SPANS = (1, 4, 13, 52)


def weekly_riders(activities: DataFrame, since: str) -> DataFrame:
    """Distinct (region, week, rider) of qualifying program rides: enough to count riders of any run of weeks.

    A rider with very many rides is reduced to one row per week and region before the shuffle.
    """
    rides = scan_since(activities, since).where(
        qualifying_condition() & F.col("is_program") & F.col("requested_at").isNotNull() & F.col("entity_id").isNotNull()
    )
    return rides.select("region", week_start("requested_at").alias("week"), "entity_id").distinct()


def rolling_riders(weekly: DataFrame, first_week: dt.date, last_week: dt.date) -> DataFrame:
    """Riders active in the last 1, 4, 13 and 52 weeks, for every week, per region and over all.

    ``weekly`` comes from :func:`weekly_riders`. An active week counts in the windows that end from then on
    until the rider's next active week takes over or the window has moved past it. So each active week is a
    step up at one end and a step down at the other, and running sums of steps are distinct counts.
    """
    once = weekly.select("week", "entity_id").distinct()
    active = weekly.withColumn("all_regions", F.lit(False)).unionByName(
        once.select(F.lit(None).cast("string").alias("region"), "week", "entity_id", F.lit(True).alias("all_regions"))
    )
    keys = ["all_regions", "region"]
    following = F.lead("week").over(Window.partitionBy(*keys, "entity_id").orderBy("week"))
    spans = active.withColumn("following", following)
    ends = [
        F.struct(F.lit(span).alias("span"), F.least(F.date_add("week", 7 * span), "following").alias("end")) for span in SPANS
    ]
    steps = spans.select(*keys, "week", F.inline(F.array(*ends))).select(
        *keys, "span", F.inline(F.array(F.struct("week", F.lit(1).alias("step")), F.struct(F.col("end").alias("week"), F.lit(-1).alias("step"))))
    )
    counted = steps.groupBy(*keys, "week").agg(
        *(F.sum(F.when(F.col("span") == span, F.col("step"))).alias(f"step_{span}") for span in SPANS)
    )
    weeks = F.sequence(F.lit(first_week), F.lit(last_week), F.expr("interval 7 days"))
    # Steps before the first week are gathered in it, so that every frame starts with all that came before.
    placed = counted.withColumn("week", F.greatest("week", F.lit(first_week))).groupBy(*keys, "week").agg(
        *(F.sum(f"step_{span}").alias(f"step_{span}") for span in SPANS)
    )
    frame = counted.select(*keys).distinct().withColumn("week", F.explode(weeks))
    so_far = Window.partitionBy(*keys).orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    riders = [F.coalesce(F.sum(f"step_{span}").over(so_far), F.lit(0)).cast("long").alias(f"riders_{span}") for span in SPANS]
    return join_keys(frame, placed, [*keys, "week"], "left").select(*keys, "week", *riders)


def weekly_program_rides(activities: DataFrame, first_week: dt.date, last_week: dt.date) -> DataFrame:
    """Qualifying program rides per Monday week, weeks without any included."""
    day = F.to_date("requested_at")
    wanted = day.between(F.lit(first_week), F.lit(last_week + dt.timedelta(6)))
    rides = scan_since(activities, first_week.isoformat()).where(qualifying_condition() & F.col("is_program") & wanted)
    counts = rides.select("activity_id", week_start(day).alias("week")).distinct().groupBy("week").agg(F.count("*").alias("rides"))
    weeks = activities.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first_week), F.lit(last_week), F.expr("interval 7 days"))).alias("week")
    )
    return weeks.join(counts, "week", "left").select("week", F.coalesce("rides", F.lit(0)).cast("long").alias("volume"))


def seasonally_adjusted(weekly: DataFrame, season_start: dt.date) -> DataFrame:
    """Splits weekly volumes into level, season and rest, whose product they are.

    The 52 weeks from ``season_start`` give the season of each week number: the volume over the mean of the
    year around it, scaled to a mean of one. The level is the mean of a quarter of adjusted weeks. The table
    has one row per calendar week, so its windows need no partition.
    """
    order = Window.partitionBy().orderBy("week")
    near = order.rowsBetween(-25, 25)
    ends = F.lag("volume", 26).over(order) + F.lead("volume", 26).over(order)
    year = (F.sum("volume").over(near) + ends / 2) / 52
    last = season_start + dt.timedelta(7 * 51)
    ratios = (
        weekly.select("week", safe_ratio(F.col("volume"), year).alias("ratio"))
        .where(F.col("week").between(F.lit(season_start), F.lit(last)))
        .select(iso_week("week").alias("season_week"), safe_ratio(F.col("ratio"), F.avg("ratio").over(Window.partitionBy())).alias("season"))
    )
    # The one year of ratios lacks week 53, which takes no season.
    numbered = weekly.withColumn("week_num", iso_week("week")).join(ratios, F.col("week_num") == F.col("season_week"), "left")
    adjusted = numbered.withColumn("adjusted", safe_ratio(F.col("volume"), F.col("season")))
    level = adjusted.withColumn("level", F.avg("adjusted").over(order.rowsBetween(-6, 6)))
    return level.select(
        "week", "week_num", "volume", "season", "adjusted", "level", safe_ratio(F.col("adjusted"), F.col("level")).alias("rest")
    )

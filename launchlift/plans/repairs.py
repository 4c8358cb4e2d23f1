"""Labels that differ from the ones that count only in case or in white space around them."""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlift.operators.relational import join_keys
from launchlift.sources.tables import Sources

#: Labels that the report's rules compare with, and the columns that hold them.
LABELS = ("finished", "autopay", "manual expense", "organic", "Eligible")
COLUMNS = {"activities": "status", "enterprise": "status", "tags": "program_type", "orgs": "eligibility"}


def repaired(column: str) -> Column:
    """The label that a text means; any other text, and null, as it is."""
    # (?U) lets \s mean all white space of Unicode; only A to Z are lower-cased.
    plain = F.translate(F.regexp_replace(column, r"(?U)^\s+|\s+$", ""), ascii_uppercase, ascii_lowercase)
    means = reduce(lambda found, label: found.when(plain == label.lower(), F.lit(label)), LABELS, F.when(F.lit(False), ""))
    return F.coalesce(means, F.col(column))


def repaired_sources(sources: Sources) -> Sources:
    """The same tables with every label repaired."""
    return sources.with_tables(**{t: sources.table(t).withColumn(c, repaired(c)) for t, c in COLUMNS.items()})


def repaired_spellings(sources: Sources) -> DataFrame:
    """Each spelling that is repaired, with its table, column, label and number of rows."""
    parts = [
        sources.table(t)
        .groupBy(F.lit(t).alias("table"), F.lit(c).alias("column"), F.col(c).alias("spelling"), repaired(c).alias("label"))
        .agg(F.count("*").alias("row_count"))
        .where("spelling <> label")
        for t, c in COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def volume_differences(stored: DataFrame, repaired_volumes: DataFrame) -> DataFrame:
    """Weekly cohort volumes of both studies side by side."""
    after = repaired_volumes.select("week", "cohort", F.col("volume").alias("repaired_volume"))
    both = join_keys(stored.select("week", "cohort", "volume"), after, ["week", "cohort"])
    return both.withColumn("difference", F.col("repaired_volume") - F.col("volume"))

"""Mixing text sources to target weights.

Small sources deserve more than their share of tokens, but not endless repetition. Each source's weight is
its token share raised to an exponent between 1 (as they come) and 0 (all alike). The exponent is narrowed
down until the mixture is as even as asked for, unless a source would then repeat too often. The weights
become whole passes over a source, each a new permutation, and a last pass cut where the token budget ends.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchlift.llm.components import saved

#: Exponents tried at once, and rounds of narrowing: 17**6 steps between 0 and 1.
SECTIONS = 17
ROUNDS = 6
#: Permutation cells per source; only the cell in which the budget ends is ordered row by row.
CELLS = 65_536
#: Up to so many sources, the weights are small enough for a copy on every executor.
BROADCAST_SOURCES = 50_000


#: Letters of scripts that are written without spaces between words: Thai and Lao, Burmese, Khmer, kana, Han.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"


def word_count(text: Column) -> Column:
    """Words between white space; in scripts without spaces, letters, which are about as many tokens.

    A text without any, or a null one, counts one, for its end mark.
    """
    words = F.regexp_count(text, F.lit(rf"[{UNSPACED}]|[^\s{UNSPACED}]+"))
    return F.greatest(F.coalesce(words, F.lit(0)), F.lit(1)).cast("long")


def fitting_exponent(totals: DataFrame, evenness: float, max_epochs: float) -> float:
    """The largest exponent whose weights have ``evenness`` of the highest entropy.

    Where a source would be repeated over ``max_epochs`` times at it, the smallest one that avoids this.
    """
    low, high = 0.0, 1.0
    share = F.col("tokens") / F.lit(float(totals.agg(F.sum("tokens")).first()[0]))
    sources = totals.count()
    for _ in range(ROUNDS):
        tries = [low + (high - low) * i / SECTIONS for i in range(SECTIONS + 1)]
        sums = []
        for i, a in enumerate(tries):
            power = F.pow(share, F.lit(a))
            # Entropy = ln(sum of powers) - sum(power * ln(power)) / sum of powers
            even = F.log(F.sum(power)) - F.sum(power * a * F.log(share)) / F.sum(power)
            repeats = F.max(power / share) * F.max(share / power)
            sums += [even.alias(f"even{i}"), repeats.alias(f"repeats{i}")]
        row = totals.agg(*sums).first()
        enough = [row[f"even{i}"] >= evenness * math.log(sources) - 1e-12 for i in range(SECTIONS + 1)]
        over = [row[f"repeats{i}"] > max_epochs for i in range(SECTIONS + 1)]
        # Exponents that are too small repeat too much or are more even than asked for.
        below = max([0, *(i for i in range(SECTIONS) if over[i] or enough[i])])
        low, high = tries[below], tries[below + 1]
    return high


def source_plan(rows: DataFrame, evenness: float, max_epochs: float, seed: int) -> DataFrame:
    """Passes per source for ``rows`` of ``source``, ``id`` and ``tokens``.

    Returns ``source``, ``weight``, ``epochs`` (passes, the last one in part), ``full`` (whole passes) and
    ``last_key``, the permutation key at which the last pass ends. Every row is read at least once.
    """
    totals = saved(rows.groupBy("source").agg(F.sum("tokens").alias("tokens")))
    if totals.isEmpty():
        return totals.selectExpr("source", "0D weight", "1D epochs", "1L full", "-1L last_key")
    exponent = fitting_exponent(totals, evenness, max_epochs)
    power = F.pow(F.col("tokens").cast("double"), F.lit(exponent))
    all_power, most = totals.agg(F.sum(power), F.max(F.col("tokens") / power)).first()
    epochs = F.greatest(power * most / F.col("tokens"), F.lit(1.0))
    plan = saved(
        totals.select("source", (power / all_power).alias("weight"), epochs.alias("epochs"), "tokens")
        .withColumn("full", F.floor(F.col("epochs") + 1e-9))
        .withColumn("rest", F.greatest((F.col("epochs") - F.col("full")) * F.col("tokens"), F.lit(0.0)))
    )
    last = permutation_key(F.col("id"), F.col("full"), seed)
    width = (1 << 63) // CELLS
    wanted = plan.select(F.col("source").alias("planned"), "full", "rest").where("rest >= 1")
    keyed = saved(
        rows.join(small(wanted), F.col("source").eqNullSafe(F.col("planned")))
        .groupBy("planned", "rest", last.alias("key"))
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("cell", F.expr(f"key div {width}"))
    )
    before = F.coalesce(
        F.sum("tokens").over(Window.partitionBy("planned").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    cells = (
        keyed.groupBy("planned", "rest", "cell")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("before", before)
        .where("before < rest and before + tokens >= rest")
        .select(F.col("planned").alias("owner"), F.col("cell").alias("edge"), "before")
    )
    inside = F.sum("tokens").over(Window.partitionBy("planned").orderBy("key"))
    ends = (
        keyed.join(small(cells), F.col("planned").eqNullSafe(F.col("owner")) & (F.col("cell") == F.col("edge")))
        .withColumn("reached", F.col("before") + inside)
        .where("reached >= rest")
        .groupBy("planned")
        .agg(F.min("key").alias("last_key"))
    )
    return saved(
        plan.join(ends, plan["source"].eqNullSafe(ends["planned"]), "left").select(
            "source", "weight", "epochs", "full", F.coalesce("last_key", F.lit(-1)).alias("last_key")
        )
    )


def small(sources: DataFrame) -> DataFrame:
    """A table with one row per source, marked for broadcast if there are few enough."""
    return F.broadcast(sources) if sources.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES else sources


def permutation_key(id: Column, epoch: Column, seed: int) -> Column:
    """The place of a row in the permutation of one pass: a hash from 0 to 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), id, epoch), 1)


def mix_sources(
    docs: DataFrame,
    tokens: Column,
    evenness: float = 0.97,
    max_epochs: float = 2.0,
    seed: int = 11,
) -> DataFrame:
    """Repeats documents so that their sources reach the target weights.

    ``docs`` needs ``doc_id`` and ``source``; ``tokens`` gives each row's length, 1 at least. Every row is
    kept; rows of sources that weigh more than their share come again, at most ``max_epochs`` times in all.
    ``evenness`` is the target entropy as a share of the highest possible. All columns are returned, with
    ``mixture``: a struct of ``epoch`` (from 0), ``position`` (0 to 1; the order in which to read the
    mixture) and the source's ``weight``. A null source is a source of its own. Rows with equal or null
    ``doc_id`` stay together in each permutation. An input column named ``mixture`` is replaced.
    """
    rows = saved(docs.select("source", F.col("doc_id").alias("id"), tokens.alias("tokens")))
    plan = source_plan(rows, evenness, max_epochs, seed).select(
        F.col("source").alias("planned"), F.struct("weight", "epochs", "full", "last_key").alias("plan")
    )
    own = F.struct(*(F.col(c) for c in docs.columns if c != "mixture"))
    whole = docs.select(own.alias("doc"), F.col("source").alias("origin"), F.col("doc_id").alias("id"))
    p = F.col("plan")
    partial = permutation_key(F.col("id"), p["full"], seed) <= p["last_key"]
    passes = F.sequence(F.lit(0).cast("long"), p["full"] - 1 + partial.cast("long"))
    key = permutation_key(F.col("id"), F.col("epoch"), seed)
    mixture = F.struct(
        F.col("epoch"),
        ((F.col("epoch") + key / F.lit(float(1 << 63))) / p["epochs"]).alias("position"),
        p["weight"].alias("weight"),
    )
    return (
        whole.join(small(plan), F.col("origin").eqNullSafe(F.col("planned")))
        .withColumn("epoch", F.explode(passes))
        .select("doc.*", mixture.alias("mixture"))
    )

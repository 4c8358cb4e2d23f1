"""How document filters interact: what each removes at every place in every order of applying them.

A document enters only by its mask, the set of filters that it fails. In each order the first of them
removes it. Each mask maps to one wide integer with a field for every step of every order, 1 where it loses
its documents. These integers, times their documents, add up per part of the corpus, and the sum's fields
are the removals at all steps. A field has 64 bits, as Spark's counts do, so no sum runs into the next one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIELD_BYTES = 8
WORD_BREAK = r"[\x20\x09-\x0D]+"


def text_filters(text: Column) -> dict[str, Column]:
    """By filter letter, whether a text is short, repetitive, shouting or full of signs; a null text is empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, WORD_BREAK), "")
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > 5 * F.length(text).cast("long"),
        "D": text.rlike(r"[#$%&*|]"),
    }


@lru_cache(maxsize=4)
def packed_removals(filters: int) -> list[int]:
    """For every mask, the integer whose field ``order * filters + step`` is 1 where the mask is removed."""
    packed = [0] * (1 << filters)
    for i, order in enumerate(permutations(range(filters))):
        for mask in range(1, 1 << filters):
            step = next(s for s, f in enumerate(order) if mask >> f & 1)
            packed[mask] |= 1 << 8 * FIELD_BYTES * (i * filters + step)
    return packed


def removals(counts: Sequence[int], filters: int) -> np.ndarray:
    """Documents removed at each (order, step), from the number of documents of every mask."""
    total = sum(n * p for n, p in zip(counts, packed_removals(filters)))
    orders = len(list(permutations(range(filters))))
    fields = total.to_bytes(orders * filters * FIELD_BYTES, "little")
    return np.frombuffer(fields, "<i8").reshape(orders, filters)


def document_masks(docs: DataFrame, part: Column, fails: dict[str, Column]) -> DataFrame:
    """Per document: ``doc_id``, ``part``, the ``mask`` of filters that it fails, and a hash of its text."""
    bits = [F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails.values())]
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", part.alias("part"), sum(bits, F.lit(0)).alias("mask"), F.sha2(text, 256).alias("same"))


def count_masks(masks: DataFrame, filters: int, traits: Sequence[str] = ()) -> DataFrame:
    """Number ``n`` of documents per ``part``, ``mask`` and ``traits`` (columns of 0 and 1).

    One more filter is added to the ``filters`` in the masks: it fails every copy of a text but the one with
    the smallest ``doc_id``; copies without an id come last, and of copies with equal ids one stays.
    Documents are reduced per text first, so that a text with very many copies is no burden to one task.
    """
    group = ["part", "mask", *traits]
    texts = masks.groupBy("same", *group).agg(F.count("*").alias("n"), F.min("doc_id").alias("least"))
    order = Window.partitionBy("same").orderBy(F.col("least").asc_nulls_last(), *group)
    first = (F.row_number().over(order) == 1).cast("long")
    copy = F.col("mask").bitwiseOR(F.lit(1 << filters))
    others = [F.struct(m.alias("mask"), n.alias("n")) for m, n in ((copy, F.col("n") - F.col("first")), (F.col("mask"), F.col("first")))]
    split = texts.withColumn("first", first).select("part", *traits, F.inline(F.array(*others)))
    return split.groupBy(*group).agg(F.sum("n").alias("n"))


def interaction_audit(masked: DataFrame, filters: str, traits: Sequence[str]) -> DataFrame:
    """Outcome of every step of every order of ``filters`` (one letter each), for each part.

    ``masked`` comes from :func:`count_masks`. Returns ``part``, ``filter_order`` and ``step`` (from 1)
    with these numbers of documents: ``kept`` after the step; ``removed`` in it; ``redundant``, which fail
    its filter but were removed before; ``unique_fails``, which fail no other filter; per trait
    ``<trait>_lost``, removed here and having it; and ``shapley``, the filter's removals over all orders.
    A part has at most one row per mask and combination of traits, so each is a small group.
    """
    n = len(filters)
    orders = [list(order) for order in permutations(range(n))]
    names = ["".join(filters[f] for f in order) for order in orders]
    lost = [f"{t}_lost" for t in traits]
    numbers = ["kept", "removed", "redundant", "unique_fails", *lost, "shapley"]

    def audit(table: pa.Table) -> pa.Table:
        masks, counts = table["mask"].to_numpy(), table["n"].to_numpy()

        def per_mask(weights: np.ndarray) -> list[int]:
            return [int(weights[masks == m].sum()) for m in range(1 << n)]

        all_masks = per_mask(counts)
        removed = removals(all_masks, n)
        acting = np.array(orders)
        fails = np.array([sum(c for m, c in enumerate(all_masks) if m >> f & 1) for f in range(n)])
        alone = np.array([all_masks[1 << f] for f in range(n)])
        shapley = np.array([removed[acting == f].sum() for f in range(n)])
        found = {
            "kept": sum(all_masks) - removed.cumsum(axis=1),
            "removed": removed,
            "redundant": fails[acting] - removed,
            "unique_fails": alone[acting],
            "shapley": shapley[acting],
        } | {c: removals(per_mask(counts * table[t].to_numpy()), n) for c, t in zip(lost, traits)}
        steps = len(orders) * n
        return pa.table(
            {
                "part": pa.array([table["part"][0].as_py()] * steps, pa.string()),
                "filter_order": pa.array(np.repeat(names, n), pa.string()),
                "step": pa.array(np.tile(np.arange(1, n + 1), len(orders)), pa.int32()),
            }
            | {c: pa.array(found[c].ravel(), pa.int64()) for c in numbers}
        )

    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in numbers)
    return masked.groupBy("part").applyInArrow(audit, schema)

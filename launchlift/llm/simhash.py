"""Near-duplicate texts by SimHash fingerprints and a vantage-point tree.

Texts with equal fingerprints are gathered first. A vantage-point tree, fitted on a bounded sample, deals
the distinct fingerprints to shards: a vantage point and a radius split each node, and fingerprints just
outside the radius also go inside, as far as the triangle inequality lets them have partners there. So
each linked pair meets in a shard. The tree has the same depth at every size, so a fingerprint has the same
few copies; shards that outgrow a task are cut by parts of the fingerprint, one of which any linked pair shares.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from launchlift.llm.components import connected_components, saved

HASH_SEED = 42
#: Levels of the tree that deals fingerprints to shards; each level repeats about 3 in 10 of them.
LEVELS = 5
#: Fingerprints that a task searches at once.
SHARD_ROWS = 500_000
#: Most fingerprints in the sample that fits the tree; it never has over an eighth of all.
SAMPLE_ROWS = 100_000
VANTAGE_TRIES = 12
#: Fingerprints with an equal part that are compared step by step; longer runs take the rest in blocks.
RUN_STEPS = 64
BLOCK_ROWS = 1_024


def fingerprint(text: str, shingle_words: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles, repeats included."""
    words = text.encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter((xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64)
    counts = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[part : part + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes)).view(">i8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """SimHash fingerprints of a text column as longs; a text without words, or a null one, gives zero."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py() or "", shingle_words) for t in texts], pa.int64())

    return hashed(text)


@dataclass
class Split:
    """A vantage point with the radius that parts its node, or a leaf if ``point`` is None."""

    point: int | None
    radius: int = 0
    inside: Split | None = None
    outside: Split | None = None
    leaf: int = 0


def best_split(prints: np.ndarray, bits: int) -> tuple[int, int] | None:
    """The vantage point and radius that leave the fewest pairs to compare, if any spares a tenth of them."""
    few = prints[:: max(1, len(prints) // 4096)]
    best, split = 0.9 * len(few) ** 2, None
    for point in few[:: max(1, len(few) // VANTAGE_TRIES)][:VANTAGE_TRIES]:
        below = np.cumsum(np.bincount(np.bitwise_count(few ^ point), minlength=65 + bits))
        radii = np.arange(1, 65)
        inside, outside = below[radii + bits - 1], len(few) - below[radii - 1]
        cost = inside.astype(float) ** 2 + outside.astype(float) ** 2
        if cost.min() < best:
            best, split = cost.min(), (int(point), int(radii[cost.argmin()]))
    return split


def parts(prints: np.ndarray, point: int, radius: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Which fingerprints go inside and outside; those that may have partners inside go to both."""
    distance = np.bitwise_count(prints ^ np.uint64(point))
    return distance < radius + bits, distance >= radius


def fit_tree(sample: np.ndarray, bits: int, levels: int) -> tuple[Split, int]:
    """A tree of at most ``levels`` splits from root to leaf, and its number of leaves."""
    leaves = 0

    def grow(prints: np.ndarray, levels: int) -> Split:
        nonlocal leaves
        split = best_split(prints, bits) if levels else None
        if split is None:
            leaves += 1
            return Split(None, leaf=leaves - 1)
        near, far = parts(prints, *split, bits)
        return Split(*split, inside=grow(prints[near], levels - 1), outside=grow(prints[far], levels - 1))

    return grow(sample, levels), leaves


def route(tree: Split, prints: np.ndarray, bits: int):
    """Yields each leaf's number with the positions of the fingerprints that belong to it."""
    stack = [(tree, np.arange(len(prints)))]
    while stack:
        node, at = stack.pop()
        if not len(at):
            continue
        if node.point is None:
            yield node.leaf, at
            continue
        near, far = parts(prints[at], node.point, node.radius, bits)
        stack += [(node.inside, at[near]), (node.outside, at[far])]


def fingerprint_part(prints: np.ndarray, number: int, bits: int) -> np.ndarray:
    """One of ``bits + 1`` parts of each fingerprint. Two within ``bits`` bits have at least one in common."""
    width = 64 // (bits + 1)
    rest = prints >> np.uint64(number * width)
    return rest if number == bits else rest & np.uint64((1 << width) - 1)


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the sets of ``a[i]`` and ``b[i]``. ``root`` has the smallest member of each one's set."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root[:] = root[root]


def unite_within(root: np.ndarray, prints: np.ndarray, order: np.ndarray, values: np.ndarray, bits: int) -> None:
    """Joins linked fingerprints that have a part in common; ``order`` sorts them by that part's ``values``."""
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    sizes = np.diff(np.append(starts, len(values)))
    last = np.repeat(starts + sizes - 1, sizes)
    at = np.arange(len(values))
    for step in range(1, RUN_STEPS + 1):
        at = at[at + step <= last[at]]
        if not len(at):
            return
        a, b = order[at], order[at + step]
        linked = np.bitwise_count(prints[a] ^ prints[b]) <= bits
        unite(root, a[linked], b[linked])
    for start, size in zip(starts[sizes > RUN_STEPS], sizes[sizes > RUN_STEPS]):
        # Most of a dense run is one set by now. Pairs within that set are settled, all others are compared.
        run = order[start : start + size]
        sets, members = np.unique(root[run], return_counts=True)
        rest = run[root[run] != sets[members.argmax()]]
        for block in range(0, len(rest), BLOCK_ROWS):
            own = rest[block : block + BLOCK_ROWS]
            a, b = np.nonzero(np.bitwise_count(prints[own, None] ^ prints[run]) <= bits)
            unite(root, own[a], run[b])


def local_links(prints: np.ndarray, bits: int, numbers: range | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever is connected among these fingerprints, by their positions.

    ``numbers`` names the parts in which linked pairs are looked for, all of them by default.
    """
    root = np.arange(len(prints))
    for number in range(bits + 1) if numbers is None else numbers:
        values = fingerprint_part(prints, number, bits)
        order = np.argsort(values, kind="stable")
        unite_within(root, prints, order, values[order], bits)
    moved = np.flatnonzero(root != np.arange(len(prints)))
    return moved, root[moved]


def deal_to_shards(distinct: DataFrame, bits: int) -> tuple[DataFrame, int]:
    """Copies of each fingerprint (column ``print``) with their ``shard``, and the cells per part of a shard.

    With 0 cells a shard is searched whole. Else it is cut into cells, numbered by shard, part of the
    fingerprint and value of that part.
    """
    total = distinct.count()
    every = max(8, -(-total // SAMPLE_ROWS))
    sample = distinct.where(F.pmod(F.xxhash64("print"), F.lit(every)) == 0).toPandas()["print"]
    tree, leaves = fit_tree(np.sort(sample.to_numpy(np.int64).view(np.uint64)), bits, LEVELS)
    cells = 4 * total // leaves // SHARD_ROWS

    def deal(batches):
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False)
            for leaf, at in route(tree, prints.view(np.uint64), bits):
                shards = [np.full(len(at), leaf)]
                if cells:
                    keys = [fingerprint_part(prints[at].view(np.uint64), i, bits) for i in range(bits + 1)]
                    shards = [(leaf * (bits + 1) + i) * cells + (k % np.uint64(cells)).astype(int) for i, k in enumerate(keys)]
                for shard in shards:
                    yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(prints[at])], names=["shard", "print"])

    return distinct.select("print").mapInArrow(deal, "shard long, print long"), cells


def fingerprint_links(distinct: DataFrame, bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints (column ``print``, distinct) within ``bits`` bits."""
    dealt, cells = deal_to_shards(distinct, bits)
    dealt = saved(dealt)
    # A shard that many close fingerprints share is cut into blocks, and each pair of blocks searched alone.
    sizes = dealt.groupBy("shard").agg(F.ceil(F.count("*") / (2 * SHARD_ROWS)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    blocks = (
        dealt.join(sizes, "shard")
        .select("shard", "print", own.alias("own"), F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"), "blocks")
        .where("own <> other or blocks = 1")
        .select("shard", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "print")
    )

    def search(table: pa.Table) -> pa.Table:
        prints = np.unique(table.column("print").to_numpy())
        part = table.column("shard")[0].as_py() // cells % (bits + 1) if cells else None
        a, b = local_links(prints.view(np.uint64), bits, part if part is None else range(part, part + 1))
        return pa.table({"a": prints[a], "b": prints[b]})

    return blocks.groupBy("shard", "low", "high").applyInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, bits: int = 3) -> DataFrame:
    """Groups documents (``doc_id``, ``text``) whose fingerprints are linked by ``bits`` or fewer bits.

    Returns one row per document: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``,
    the smallest ``doc_id`` reachable over links, itself included. Texts that are null or without words
    have fingerprint zero and are linked like any other. Rows without a ``doc_id`` take part, too, but
    never name a component. Other columns are not read.
    """
    prints = saved(docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("print")))
    distinct = saved(prints.groupBy("print").agg(F.min("doc_id").alias("first")))
    found = connected_components(fingerprint_links(distinct, bits))
    roots = distinct.join(found, distinct["print"] == found["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("root")
    )
    named = roots.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = roots.join(named, "root").select("print", "component_id")
    return prints.join(groups, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )

"""Exact search for the largest inner products with a paged metric tree.

Every vector gets one more component that brings all to the same length. Among such vectors the largest
inner product is the smallest distance, so a metric tree can search it. The tree's pages are dealt over the
cluster; inner nodes keep a routing vector, a covering radius and the distance to their parent. A query
visits nodes best first, and the triangle inequality with those stored distances rules out pages, nodes and
single vectors before any further distance is computed.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchlift.llm.components import saved

#: Vectors in a page, in a leaf, children of an inner node, and queries that one task holds.
PAGE_ROWS = 20_000
LEAF_ROWS = 256
FANOUT = 8
QUERY_ROWS = 8_192
#: Sampled vectors: they route to the pages and give each query a first bound on its worst result.
SAMPLE_ROWS = 2_000
#: Relative slack of bounds, so that rounding never rules out a result.
SLACK = 1e-9


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """List column as rows of equal width; missing components are zero."""
    sizes = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(column), width))
    rows[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return rows


def extended(rows: np.ndarray, length: float) -> np.ndarray:
    """Rows with the component that brings each to ``length``."""
    rest = np.maximum(length**2 - (rows**2).sum(axis=1), 0)
    return np.concatenate([rows, np.sqrt(rest)[:, None]], axis=1)


def distances(rows: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(((rows - point) ** 2).sum(axis=1))


@dataclass
class Node:
    """A routing vector with its covering radius and the distance to its parent's routing vector."""

    route: np.ndarray
    radius: float
    to_parent: float
    children: list[Node]
    at: np.ndarray
    to_route: np.ndarray


def build(rows: np.ndarray, at: np.ndarray, route: np.ndarray, to_parent: float = 0.0) -> Node:
    """The tree over rows ``at``. Rows that can't be told apart stay in one leaf."""
    own = distances(rows[at], route)
    radius = float(own.max(initial=0))
    if len(at) <= LEAF_ROWS or radius == 0:
        return Node(route, radius, to_parent, [], at, own)
    picks, nearest = [int(own.argmax())], None
    while len(picks) <= FANOUT:
        new = distances(rows[at], rows[at[picks[-1]]])
        nearest = new if nearest is None else np.minimum(nearest, new)
        if nearest.max() == 0 or len(picks) == FANOUT:
            break
        picks.append(int(nearest.argmax()))
    to_picks = np.stack([distances(rows[at], rows[at[p]]) for p in picks])
    side = to_picks.argmin(axis=0)
    if len(picks) < 2 or np.bincount(side).max() == len(at):
        return Node(route, radius, to_parent, [], at, own)
    children = [
        build(rows, at[side == i], rows[at[p]], float(own[p])) for i, p in enumerate(picks) if (side == i).any()
    ]
    return Node(route, radius, to_parent, children, at[:0], own[:0])


def search(root: Node, rows: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int, least: float):
    """The ``k`` best rows for an extended query, other than row id ``own``: ids and inner products.

    ``least`` is a score that the k-th best result reaches for certain. Best first: nodes wait in a heap
    by the highest score that their radius allows.
    """
    length = float(rows[0] @ rows[0]) + float(query @ query)
    slack = SLACK * length
    top = lambda nearest: (length - max(nearest, 0.0) ** 2) / 2 + slack
    best_ids, best = np.empty(0, ids.dtype), np.empty(0)
    distance = float(np.linalg.norm(query - root.route))
    heap = [(-top(distance - root.radius), 0, distance, root)]
    order = 0
    while heap and -heap[0][0] >= least:
        _, _, distance, node = heapq.heappop(heap)
        for child in node.children:
            if top(abs(distance - child.to_parent) - child.radius) < least:
                continue  # the stored distance to the parent rules it out
            to_child = float(np.linalg.norm(query - child.route))
            bound = top(to_child - child.radius)
            if bound >= least:
                order += 1
                heapq.heappush(heap, (-bound, order, to_child, child))
        if len(node.at):
            reach = np.abs(distance - node.to_route)
            at = node.at[(length - reach**2) / 2 + slack >= least]
            at = at[ids[at] != own]
            scores = rows[at, :-1] @ query[:-1]
            good = scores >= least
            best_ids, best = np.append(best_ids, ids[at[good]]), np.append(best, scores[good])
            if len(best) > k:
                first = np.lexsort((best_ids, -best))[:k]
                best_ids, best = best_ids[first], best[first]
            if len(best) == k:
                least = max(least, best.min())
    return best_ids, best


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """For each query row the ``k`` other rows with the largest inner products.

    ``vectors`` has ``vec_id`` and ``vector``, a list of whole numbers whose inner products stay below
    2**53; rows where either is null take no part, and missing components of shorter vectors count as
    zero. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores rank by ``vec_id``.
    Fewer rows than ``k`` give fewer results. Other columns are not read.
    """
    rows = saved(
        vectors.where("vec_id is not null and vector is not null").select(
            "vec_id", F.col("vector").cast("array<double>").alias("vector"), is_query.alias("asks")
        )
    )
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    n, asking, width, longest = rows.agg(
        F.count("*"), F.count_if("asks"), F.coalesce(F.max(F.size("vector")), F.lit(0)), F.max(square)
    ).first()
    length = float(longest or 0) ** 0.5
    every = max(1, n // SAMPLE_ROWS)
    picked = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(every)) == 0).limit(2 * SAMPLE_ROWS).toArrow()
    sample = extended(matrix(picked["vector"].combine_chunks(), width), length) if len(picked) else np.ones((1, width + 1))
    sample_ids = picked["vec_id"].to_numpy()
    routes = sample[: max(1, min(len(sample), n // PAGE_ROWS))]

    def to_pages(batches):
        for batch in batches:
            own = extended(matrix(batch.column("vector"), width), length)
            far = np.stack([distances(own, r) for r in routes])
            yield pa.RecordBatch.from_arrays(
                [pa.array(far.argmin(axis=0)), pa.array(far.min(axis=0)), batch.column("vec_id"), batch.column("vector")],
                names=["page", "distance", "vec_id", "vector"],
            )

    paged = saved(rows.mapInArrow(to_pages, "page long, distance double, vec_id long, vector array<double>"))
    sizes = paged.groupBy("page").agg(
        F.max("distance").alias("radius"), F.ceil(F.count("*") / (2 * PAGE_ROWS)).cast("int").alias("slices")
    )
    pages = {r.page: (r.radius, r.slices) for r in sizes.collect()}
    blocks = max(1, -(-asking // QUERY_ROWS))

    def to_queries(batches):
        """Deals each query to the pages that its first bound doesn't rule out."""
        for batch in batches:
            own = extended(matrix(batch.column("vector"), width), length)
            own[:, -1] = 0
            ids = batch.column("vec_id").to_numpy()
            known = np.where(ids[:, None] == sample_ids, -np.inf, own[:, :-1] @ sample[: len(sample_ids), :-1].T)
            least = np.sort(known, axis=1)[:, -k] if known.shape[1] >= k else np.full(len(ids), -np.inf)
            both = length**2 + (own**2).sum(axis=1)
            for page, (radius, slices) in pages.items():
                near = np.maximum(distances(own, routes[page]) - radius, 0)
                at = np.flatnonzero((both - near**2) / 2 + SLACK * both >= least)
                for part in range(slices):
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(at), page)),
                            pa.array(np.full(len(at), part)),
                            pa.array(ids[at]),
                            pa.array(least[at]),
                            batch.column("vector").take(pa.array(at)),
                        ],
                        names=["page", "part", "query_id", "least", "vector"],
                    )

    block = lambda column: F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int").alias("block")
    queries = rows.where("asks").select("vec_id", "vector").mapInArrow(
        to_queries, "page long, part long, query_id long, least double, vector array<double>"
    )
    part = F.pmod(F.xxhash64("vec_id"), F.col("slices")).alias("part")
    stored = paged.join(sizes.select("page", "slices"), "page").select(
        "page", part, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "vec_id", "vector"
    )

    def search_page(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(held):
            own = extended(matrix(held["vector"].combine_chunks(), width), length)
            ids = held["vec_id"].to_numpy()
            tree = build(own, np.arange(len(own)), own[0])
            points = np.pad(matrix(asked["vector"].combine_chunks(), width), ((0, 0), (0, 1)))
            for query, point, least in zip(asked["query_id"].to_numpy(), points, asked["least"].to_numpy()):
                best_ids, best = search(tree, own, ids, point, query, k, least)
                found.append((np.full(len(best), query), best_ids, best.astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    key = ("page", "part", "block")
    found = (
        queries.withColumn("block", block("query_id"))
        .groupBy(*key)
        .cogroup(stored.groupBy(*key))
        .applyInArrow(search_page, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

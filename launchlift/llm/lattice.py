"""Near-duplicate embeddings by lattice hashing.

Random projections map each unit vector to several eight-dimensional points per table, and every point is
decoded to the closest point of the E8 lattice, the densest packing in eight dimensions. Vectors close in
angle land in the same cell or in neighbouring ones, so each vector also looks into the cells next to its
own. Whatever meets is a candidate, and its exact cosine decides.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlift.llm.components import connected_components, saved

#: Tables, lattice points per table, and the side of a lattice cell in units of projected length.
TABLES = 8
POINTS = 3
CELL = 0.9
SEED = 20


def lattice_points(x: np.ndarray) -> np.ndarray:
    """The closest E8 lattice point of each row of eight coordinates.

    E8 is the union of D8, the integer points with an even sum, and D8 moved by a half in each coordinate.
    """

    def even(y: np.ndarray) -> np.ndarray:
        near = np.rint(y)
        odd = np.flatnonzero(near.sum(axis=1) % 2)
        worst = np.abs(y - near)[odd].argmax(axis=1)
        near[odd, worst] += np.where(y[odd, worst] >= near[odd, worst], 1, -1)
        return near

    whole, half = even(x), even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


@lru_cache(maxsize=1)
def neighbours() -> np.ndarray:
    """The 240 shortest lattice vectors, which lead from a cell to those that touch it most."""
    rows = [
        [s if k == i else t if k == j else 0 for k in range(8)]
        for i, j in combinations(range(8), 2)
        for s, t in product((1, -1), repeat=2)
    ]
    return np.array(rows + [v for v in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in v) % 2 == 0])


def cell_keys(vectors: np.ndarray, table: int) -> np.ndarray:
    """Keys of each vector's own cell (first column) and of the neighbouring cells to look into.

    In each of the table's lattice points, either the closest or the second closest cell is taken.
    """
    random = np.random.default_rng([SEED, table, vectors.shape[1]])
    keys = np.full((len(vectors), 1), table, np.int64)
    for _ in range(POINTS):
        x = vectors @ random.normal(scale=8**-0.5 / CELL, size=(vectors.shape[1], 8))
        weights = random.integers(-(2**62), 2**62, 8) | 1
        near = lattice_points(x)
        step = neighbours()[((x - near) @ neighbours().T).argmax(axis=1)]
        own, other = ((2 * p).astype(np.int64) @ weights for p in (near, near + step))
        keys = np.concatenate([keys + own[:, None], keys + other[:, None]], axis=1)
    return keys


def candidate_pairs(vectors: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of vectors with equal labels that share a cell in some table."""

    def cells(batches):
        for batch in batches:
            column = batch.column("vector")
            sizes = np.diff(column.offsets.to_numpy())
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                part = column.take(pa.array(at)).flatten().to_numpy().reshape(-1, size).astype(float)
                part /= np.abs(part).max(axis=1, keepdims=True)
                part /= np.linalg.norm(part, axis=1, keepdims=True)
                ids, labels = (batch.column(c).take(pa.array(at)) for c in ("vec_id", "label"))
                for table in range(TABLES):
                    keys = cell_keys(part, table)
                    lists = pa.ListArray.from_arrays(
                        np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), pa.array(keys.ravel())
                    )
                    yield pa.RecordBatch.from_arrays([ids, labels, lists], names=["vec_id", "label", "keys"])

    label = vectors.schema["label"].dataType.simpleString()
    found = saved(vectors.mapInArrow(cells, f"vec_id long, label {label}, keys array<long>"))
    own = found.select("label", F.col("keys")[0].alias("key"), F.col("vec_id").alias("a"))
    looks = found.select("label", F.explode("keys").alias("key"), F.col("vec_id").alias("b"))
    return (
        own.join(looks, ["label", "key"])
        .where("a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def similar_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Links vectors (``vec_id``, ``vector``, ``label``) of equal labels by a cosine of ``threshold`` or more.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest ``vec_id`` reachable over links, itself included) and ``kept``, true
    for the row that names its component. Equal vectors are compared once and counted each. Vectors that
    are null, empty, zero or hold a null or non-finite component link with nothing, and neither do rows
    with a null label or ``vec_id``. Other columns are not read.
    """
    rows = saved(vectors.select("vec_id", "vector", "label"))
    sound = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(
        "vector", lambda x: x != 0
    )
    usable = rows.where(sound & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    distinct = saved(usable.groupBy("label", "vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    unit = F.transform("vector", lambda x: x.cast("double"))
    length = lambda v: F.sqrt(F.aggregate(v, F.lit(0.0), lambda total, x: total + x * x))
    units = distinct.select("vec_id", "copies", unit.alias("unit"), length(unit).alias("length"))
    left = units.toDF("a", "copies_a", "unit_a", "length_a")
    right = units.toDF("b", "copies_b", "unit_b", "length_b")
    dot = F.aggregate(F.zip_with("unit_a", "unit_b", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    links = saved(
        candidate_pairs(distinct.select("vec_id", "label", "vector"))
        .join(left, "a")
        .join(right, "b")
        .where(dot / (F.col("length_a") * F.col("length_b")) >= threshold)
        .select("a", "b", "copies_a", "copies_b")
    )
    counts = (
        links.select(F.col("a").alias("vec_id"), F.col("copies_b").alias("n"))
        .union(links.select("b", "copies_a"))
        .groupBy("vec_id")
        .agg(F.sum("n").alias("others"))
    )
    found = connected_components(links.select("a", "b"))
    classes = (
        distinct.join(counts, "vec_id", "left")
        .join(found.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "label",
            "vector",
            (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    joined = rows.join(classes, ["label", "vector"], "left").select(
        "vec_id",
        F.when(F.col("vec_id").isNotNull(), F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")).alias("component_id"),
    )
    return joined.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))

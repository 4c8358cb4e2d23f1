"""How far the sources of a language differ in their vocabulary, and by which words.

Each task counts terms with Arrow's compute functions: texts are lower-cased, split and dictionary-encoded as
whole columns, and hash grouping adds up the partial counts. Spark merges these. Each language's counts are
then dealt to shards of terms, and every shard holds a matrix of its terms by the language's sources. The
sources' distances within the shard follow from its columns, and sums over the shards are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from launchlift.llm.components import saved
from launchlift.llm.word_table import blocks

#: What separates terms once letters are lower-cased: all of ASCII but a to z.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Shares are whole parts of this.
WHOLE = 10**9
#: Rows of partial counts that a task holds before it passes them on, and cells of a shard's matrix.
HELD_ROWS = 500_000
SHARD_CELLS = 2_000_000

KEYS = ["lang", "source", "term"]
COUNTS = pa.schema([(k, pa.string()) for k in KEYS] + [("n", pa.int64()), ("docs", pa.int64())])


def block_counts(langs: pa.Array, sources: pa.Array, texts: pa.Array) -> pa.Table:
    """Occurrences and documents of each term, by language and source.

    Each language and source has a row with a null term as well, so that none without terms is lost.
    """
    split = pc.split_pattern_regex(pc.ascii_lower(texts.cast(pa.large_string())), SEPARATORS)
    terms = pc.list_flatten(split).dictionary_encode()
    empty = pc.index(terms.dictionary, "").as_py()
    pairs = pa.table({"doc": pc.list_parent_indices(split), "code": terms.indices})
    per_doc = pairs.filter(pc.not_equal(pairs["code"], empty)).group_by(["doc", "code"]).aggregate([([], "count_all")])
    doc = per_doc["doc"]
    counted = pa.table(
        {"lang": langs.take(doc), "source": sources.take(doc), "code": per_doc["code"], "n": per_doc["count_all"]}
    )
    counted = counted.group_by(["lang", "source", "code"]).aggregate([("n", "sum"), ("n", "count")])
    found = [counted["lang"], counted["source"], terms.dictionary.take(counted["code"]), counted["n_sum"], counted["n_count"]]
    groups = pa.table({"lang": langs, "source": sources}).group_by(["lang", "source"]).aggregate([([], "count_all")])
    nothing = pa.nulls(len(groups), pa.string()), *[pa.repeat(pa.scalar(0, pa.int64()), len(groups))] * 2
    return pa.concat_tables(
        [
            pa.table(found, names=COUNTS.names).cast(COUNTS),
            pa.table([groups["lang"], groups["source"], *nothing], names=COUNTS.names).cast(COUNTS),
        ]
    )


def partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial term counts of a task's documents (``lang``, ``source``, ``text``)."""
    held = COUNTS.empty_table()
    for batch in batches:
        start = 0
        for texts in blocks(batch.column(2)):
            langs, sources = (batch.column(i).slice(start, len(texts)) for i in (0, 1))
            start += len(texts)
            both = pa.concat_tables([held, block_counts(langs, sources, texts)])
            merged = both.group_by(KEYS).aggregate([("n", "sum"), ("docs", "sum")])
            held = merged.select([*KEYS, "n_sum", "docs_sum"]).rename_columns(COUNTS.names)
            if len(held) > HELD_ROWS:
                yield from held.to_batches(max_chunksize=50_000)
                held = COUNTS.empty_table()
    yield from held.to_batches(max_chunksize=50_000)


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(WHOLE * counts / totals), exactly: long division by thousands, so that nothing overflows."""
    whole, rest = 0, counts
    for _ in range(3):
        part, rest = np.divmod(rest * 1000, totals)
        whole = whole * 1000 + part
    return whole + 1


def vocabulary_divergence(docs: DataFrame, min_docs: int = 30, smoothing: int = 5, top: int = 50) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart.

    ``docs`` needs ``lang``, ``source`` and ``text``; nulls count as empty. Terms are runs of letters a to z
    and of characters beyond ASCII, with A to Z lower-cased; those in at least ``min_docs`` documents of a
    language count. A source's share of a term, and the language's, is 1 + floor(10**9 * (count +
    ``smoothing``) / (N + ``smoothing`` * V)) for N occurrences of all V terms.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, largest value first, then
    by item). Part ``pair`` has all other sources of the language, with the sum of differences between both
    sources' shares. Part ``term`` has the ``top`` terms whose share in the source most exceeds the language's.
    """
    clean = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    partial = clean.mapInArrow(partial_counts, "lang string, source string, term string, n long, docs long")
    # Terms are dealt by language, so that the sum over sources needs no further shuffle.
    merged = partial.repartition("lang", "term").groupBy(KEYS).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    everywhere = F.sum("docs").over(Window.partitionBy("lang", "term"))
    counts = saved(merged.withColumn("docs", everywhere).where(F.col("term").isNull() | (F.col("docs") >= min_docs)).drop("docs"))

    terms = counts.groupBy("lang", "term").agg(F.sum("n").alias("n"))
    languages = terms.groupBy("lang").agg(F.count("term").alias("terms"), F.sum("n").alias("lang_n"))
    groups = counts.groupBy("lang", "source").agg(F.sum("n").alias("source_n"))
    width = groups.groupBy("lang").agg(F.count("*").alias("sources"))
    shards = F.greatest(F.lit(1), F.ceil(F.col("terms") * F.col("sources") / SHARD_CELLS)).cast("int")
    languages = saved(languages.join(width, "lang").withColumn("shards", shards))

    dealt = counts.where("term is not null").join(languages.select("lang", "shards"), "lang").select(
        *KEYS, "n", F.pmod(F.xxhash64("term"), "shards").cast("int").alias("shard")
    )
    every = groups.join(languages, "lang").withColumn("shard", F.explode(F.expr("sequence(0, shards - 1)")))
    every = every.toDF(*every.columns)  # columns of its own, for the cogroup

    def compare(rows: pa.Table, sources: pa.Table) -> pa.Table:
        """Distances and outstanding terms of one language's sources, as far as one shard of terms goes."""
        names = sources["source"].combine_chunks()
        words = rows["term"].combine_chunks().dictionary_encode()
        order = pc.array_sort_indices(words.dictionary).to_numpy()  # by UTF-8 bytes
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        n = np.zeros((len(names), len(order)), np.int64)
        n[pc.index_in(rows["source"], names).to_numpy(), place[words.indices.to_numpy()]] = rows["n"].to_numpy()
        extra = smoothing * sources["terms"][0].as_py()
        own = shares(n + smoothing, sources["source_n"].to_numpy()[:, None] + extra)
        overall = shares(n.sum(axis=0) + smoothing, np.array(sources["lang_n"][0].as_py() + extra))
        at, parts, items, values = [], [], [], []
        for i in range(len(names)):
            others = np.delete(np.arange(len(names)), i)
            at.append(np.full(len(others), i))
            items.append(names.take(pa.array(others)))
            values.append(np.abs(own[others] - own[i]).sum(axis=1))
            parts += ["pair"] * len(others)
            above = own[i] - overall
            best = np.flatnonzero((n[i] > 0) & (above > 0))
            best = best[np.argsort(-above[best], kind="stable")[:top]]
            at.append(np.full(len(best), i))
            items.append(words.dictionary.take(pa.array(order[best])))
            values.append(above[best])
            parts += ["term"] * len(best)
        lang = pa.array([sources["lang"][0].as_py()] * len(parts), pa.string())
        return pa.table(
            {
                "lang": lang,
                "source": names.take(pa.array(np.concatenate(at))),
                "part": pa.array(parts, pa.string()),
                "item": pa.concat_arrays(items),
                "value": np.concatenate(values),
            }
        )

    schema = "lang string, source string, part string, item string, value long"
    found = dealt.groupBy("lang", "shard").cogroup(every.groupBy("lang", "shard")).applyInArrow(compare, schema)
    key = ["lang", "source", "part"]
    first = Window.partitionBy(*key).orderBy(F.desc("value"), "item")
    ranked = found.groupBy(*key, "item").agg(F.sum("value").alias("value")).withColumn("rank", F.row_number().over(first))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))

"""Filter interactions and source vocabularies against plain Python over small invented corpora."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from launchlift.llm import filter_audit, source_divergence

ODD_TEXTS = [None, "", " \t ", "UPPER CASE " * 30, "a # b", "same words " * 40, "é 漢字 😀 " * 3, "x" * 200_000]


def invented_documents(count: int) -> list[tuple]:
    """Rows of (doc_id, source, text) with copies, empty and null texts, and null sources."""
    dice = random.Random(8)
    plain = [" ".join(dice.choice("one Two three FOUR five% six seven".split()) + str(dice.randint(0, k)) for _ in range(60)) for k in (2, 50, 900)]
    return [(i, dice.choice(["web", "books", None]), dice.choice(plain + ODD_TEXTS)) for i in range(count)]


def plain_audit(docs: list[tuple], good: set[int]) -> dict[tuple, tuple]:
    first: dict[str, int] = {}
    for i, _, text in docs:
        first[text or ""] = min(i, first.get(text or "", i))
    parts = defaultdict(list)
    for i, source, text in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": re.search(r"[#$%&*|]", text),
            "E": first[text] < i,
        }
        parts[source or ""].append(({f for f, failed in fails.items() if failed}, i in good))
    found = {}
    for part, rows in parts.items():
        steps, shapley = {}, Counter()
        for order in permutations("ABCDE"):
            live = rows
            for step, f in enumerate(order, 1):
                gone = [r for r in live if f in r[0]]
                live = [r for r in live if f not in r[0]]
                shapley[f] += len(gone)
                redundant = sum(f in r[0] for r in rows) - len(gone)
                alone = sum(r[0] == {f} for r in rows)
                steps["".join(order), step] = f, (len(live), len(gone), redundant, alone, sum(r[1] for r in gone))
        found |= {(part, *key): (*row, shapley[f]) for key, (f, row) in steps.items()}
    return found


@pytest.mark.parametrize("count", [0, 1, 300])
def test_filter_audit_equals_applying_every_order(spark, count):
    docs, good = invented_documents(count), set(range(0, count, 3))
    rows = spark.createDataFrame(docs, "doc_id long, source string, text string").withColumn("mask", F.lit("clash"))
    masks = filter_audit.document_masks(rows, F.coalesce("source", F.lit("")), filter_audit.text_filters(F.col("text")))
    masks = masks.withColumn("good", (F.col("doc_id") % 3 == 0).cast("int"))
    audit = filter_audit.interaction_audit(filter_audit.count_masks(masks, 4, ["good"]), "ABCDE", ["good"])
    assert {tuple(r[:3]): tuple(r[3:]) for r in audit.collect()} == plain_audit(docs, good)


def test_copies_without_an_id_or_with_equal_ids_leave_one(spark):
    rows = [(None, "a", 0, "x"), (7, "a", 0, "x"), (7, "b", 0, "x"), (None, "b", 0, "y"), (None, "b", 0, "y")]
    masks = spark.createDataFrame(rows, "doc_id long, part string, mask int, same string")
    counted = {(r.part, r.mask): r.n for r in filter_audit.count_masks(masks, 0).collect()}
    assert counted == {("a", 0): 1, ("a", 1): 1, ("b", 0): 1, ("b", 1): 2}


def test_packed_fields_hold_very_large_counts():
    counts = [0, 2**61, 5, 2**60]  # two filters: only the first fails, only the second, both
    assert filter_audit.removals(counts, 2).tolist() == [[2**61 + 2**60, 5], [5 + 2**60, 2**61]]


def plain_divergence(docs: list[tuple], min_docs: int, smoothing: int, top: int) -> set[tuple]:
    counts, spread = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter)
    for lang, source, text in docs:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        counts[lang or ""][source or ""].update(terms)
        spread[lang or ""].update(set(terms))
    found = set()
    for lang, sources in counts.items():
        kept = [t for t, n in spread[lang].items() if n >= min_docs]

        def shares(count: Counter) -> dict[str, int]:
            total = sum(count[t] for t in kept) + smoothing * len(kept)
            return {t: 1 + 10**9 * (count[t] + smoothing) // total for t in kept}

        own, overall = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s in sources:
            pairs = [(-sum(abs(own[s][t] - own[o][t]) for t in kept), o) for o in sources if o != s]
            above = [(overall[t] - own[s][t], t) for t in kept if sources[s][t] and own[s][t] > overall[t]]
            for part, rows in (("pair", sorted(pairs)), ("term", sorted(above)[:top])):
                found |= {(lang, s, part, item, -v, rank) for rank, (v, item) in enumerate(rows, 1)}
    return found


@pytest.mark.parametrize("cells", [40, source_divergence.SHARD_CELLS])
def test_divergence_equals_plain_python_over_one_and_many_shards(spark, monkeypatch, cells):
    monkeypatch.setattr(source_divergence, "SHARD_CELLS", cells)
    dice = random.Random(5)
    words = ["The", "the", "été", "漢字", "don't", "a-b", "X9y", "zebra", "ÀB", "\x00", "ω", "😀"]
    rows = [
        (dice.choice(["en", "fr", None]), dice.choice(["web", "books", None, "news"]),
         dice.choice([None, "", "12 34", " ".join(dice.choices(words, range(1, 13), k=dice.randint(1, 40)))]))
        for _ in range(200)
    ] + [("xx", "alone", "rare"), ("yy", "a", None), ("yy", "b", "12"), ("en", "web", "word " * 100_000)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").withColumn("term", F.lit("clash"))
    found = source_divergence.vocabulary_divergence(docs, min_docs=4, top=3).collect()
    want = plain_divergence(rows, 4, 5, 3)
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_divergence_of_no_documents_is_empty(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert source_divergence.vocabulary_divergence(docs).collect() == []


def test_shares_of_huge_counts_are_exact():
    counts, total = np.array([5, 10**15 - 1, 123_456_789_012_345]), np.array(10**15)
    assert source_divergence.shares(counts, total).tolist() == [1 + 10**9 * int(c) // 10**15 for c in counts]
